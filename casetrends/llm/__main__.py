"""Run a corpus operator on the tables in a data folder and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from casetrends.llm import queries
from casetrends.session import build_session

JOBS = (
    queries.sentencepiece_tokens,
    queries.line_dedup,
    queries.repetition_rules,
    queries.quality_scores,
    queries.warc_round_trip,
    queries.url_verdicts,
    queries.packed_pieces,
    queries.minhash_dedup,
    queries.embedding_dedup,
    queries.secret_findings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    job(build_session(job.__name__), **options).write.parquet(output_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m casetrends.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    job_parsers = {
        job: subparsers.add_parser(
            job.__name__, help=_get_docstring_summary(job.__doc__)
        )
        for job in JOBS
    }
    for job, subparser in job_parsers.items():
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    job_parsers[queries.warc_round_trip].add_argument(
        "--archive",
        dest="archive_dir",
        help="folder in which to keep the WARC files and index",
    )
    job_parsers[queries.secret_findings].add_argument(
        "--ledger",
        dest="ledger_dir",
        help="folder of the ledger that successive runs share",
    )
    return parser


def _get_docstring_summary(docstring: str) -> str:
    return docstring.partition("\n")[0]


if __name__ == "__main__":
    main()
