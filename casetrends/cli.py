"""Command-line interface for named queries, ad-hoc SQL, batch jobs and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from casetrends.jobs import analysis, corrections, exports, ingest
from casetrends.plans import inputs
from casetrends.plans.catalog import Report, named_queries, run_report
from casetrends.session import build_session
from casetrends.sources.commits import current_output
from casetrends.sources.retention import find_superseded_folders
from casetrends.sources.sorted_csv import CSV_OPTIONS
from casetrends.sources.tables import read_table_at
from casetrends.streaming import case_files, feed, totals
from casetrends.streaming.runner import TriggerConfig

MAX_DISPLAY_ROWS = 25
# By default, a named query is sorted by whichever of these columns are in its result.
DEFAULT_SORT_COLUMNS = (
    *("board", "chart", "panel", "metric", "grain", "payload_id", "file_id", "line_no"),
    *(
        "vintage",
        "date",
        "week_start",
        "period_start",
        "hour_start",
        "level",
        "position",
        "rank",
    ),
    *("country", "province"),
)

_STREAMS = {
    "case-files": case_files.stream_case_files,
    "world-totals": totals.stream_world_totals,
    "country-daily": totals.stream_country_daily,
    "location-latest": feed.stream_location_latest,
    "update-windows": feed.stream_update_windows,
}
_PATH_OPTIONS = {
    "--data": "folder with the input tables, each as NAME.parquet",
    "--case-files": "CSV file, folder of CSV files, or archive table ending in .parquet",
    "--population": "population list, as CSV or ending in .parquet",
    "--updates": "Parquet file or folder with a batch of the update feed",
    "--source": "folder in which the files arrive",
    "--output": "folder that the job writes to",
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {_get_docstring_summary(query)}"
                for name, query in named_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(build_session(f"casetrends {args.command}"), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a data folder, case files or an ingested table."""
    report = run_report(spark, args.data, args.name, args.population)
    sort_columns = [
        name for name in DEFAULT_SORT_COLUMNS if name in report.rows.columns
    ] or report.rows.columns[:1]
    _output_report(
        report,
        ", ".join(sort_columns) if args.order_by is None else args.order_by,
        args,
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement with the named queries available as views."""
    _output_report(
        run_report(spark, args.data, args.statement, args.population),
        args.order_by,
        args,
    )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all report tables and chart datasets from case files and a population list."""
    sources = analysis.AnalysisInputs(
        args.case_files, args.population, args.overrides, args.past_epidemics
    )
    analysis.run_analysis(spark, sources, args.output).orderBy("dataset").show(
        MAX_DISPLAY_ROWS, False
    )
    print(current_output(spark, args.output))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export JSON for the area and bar charts from case files."""
    exports.export_world_totals(spark, args.case_files, args.output)
    print(current_output(spark, args.output))


def _publish_charts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the daily world totals as one JSON array per chart."""
    data, _ = inputs.open_input(spark, args.data)
    exports.publish_chart_payloads(inputs.counted_reports(spark, data), args.output)
    print(current_output(spark, args.output))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new case files into a table."""
    accepted_df, rejected_df = ingest.ingest_case_files(
        spark, args.case_files, args.output
    )
    print(
        f"The table holds {accepted_df.count()} rows and {rejected_df.count()} rejected lines or files"
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge updates into the case and country tables, creating them from a data folder if needed."""
    cases_df = inputs.cleaned_reports(spark, args.data)
    corrections.init_case_table(cases_df, args.output)
    corrections.init_country_table(cases_df, args.output)
    updates_df = read_table_at(spark, args.updates, "case_updates")
    corrections.apply_feed(updates_df, args.output).groupBy("change").count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact merged updates into the case table to speed up reads."""
    corrections.case_table(spark, args.output).compact()


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List superseded folders under an output path without deleting them."""
    for folder in find_superseded_folders(spark, args.output):
        print(folder)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive."""
    lookups = (
        [inputs.population(spark, args.data)] if args.name == "country-daily" else []
    )
    trigger = TriggerConfig(args.interval, args.files_per_batch)
    _STREAMS[args.name](
        spark, args.source, *lookups, args.output, trigger
    ).awaitTermination()


def _output_report(
    report: Report, order_by: str | None, args: argparse.Namespace
) -> None:
    df, rejected_df = report
    if order_by:
        df = df.sparkSession.sql(f"SELECT * FROM {{rows}} ORDER BY {order_by}", rows=df)
    if args.output:
        options = CSV_OPTIONS if args.format == "csv" else {}
        df.write.format(args.format).options(**options).save(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)

    if args.rejected:
        rejected_df.write.options(**CSV_OPTIONS).csv(args.rejected)
    elif n_rejected := rejected_df.count():
        print(f"{n_rejected} lines or files were set aside; --rejected writes them all")
        rejected_df.orderBy("line_no", "file_name").drop("file_id").show(
            MAX_DISPLAY_ROWS, truncate=False
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casetrends", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_required_paths(
        subparser: argparse.ArgumentParser, *path_options: str
    ) -> None:
        for option in path_options:
            subparser.add_argument(option, required=True, help=_PATH_OPTIONS[option])

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        add_required_paths(subparser, *path_options)
        return subparser

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    for subparser in (
        query_parser,
        sql_parser,
        add_command("hand-off", _publish_charts, "--output"),
    ):
        data_help = "data folder, CSV file or folder, or the output of ingest"
        subparser.add_argument("--data", "--case-files", required=True, help=data_help)
    for subparser in (query_parser, sql_parser):
        subparser.add_argument("--population", help=_PATH_OPTIONS["--population"])
        subparser.add_argument(
            "--order-by", help='such as "date, confirmed DESC"; "" for no order'
        )
        subparser.add_argument(
            "--rejected", help="new folder for the lines and files set aside"
        )
        subparser.add_argument(
            "--output", help="new folder for all rows; else the first are shown"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "json", "csv"], default="parquet"
        )

    analyse_parser = add_command(
        "analyse", _analyse, "--case-files", "--population", "--output"
    )
    analyse_parser.add_argument(
        "--overrides", help="Parquet table of corrected populations"
    )
    analyse_parser.add_argument(
        "--past-epidemics", help="Parquet table of earlier epidemics"
    )
    add_command("export", _export, "--case-files", "--output")
    add_command("ingest", _ingest, "--case-files", "--output")
    add_command("merge", _merge, "--data", "--updates", "--output")
    add_command("compact", _compact, "--output")
    add_command("superseded", _list_superseded, "--output")

    stream_subparsers = add_command("stream", _stream).add_subparsers(
        dest="name", required=True
    )
    for name, job in _STREAMS.items():
        stream_parser = stream_subparsers.add_parser(
            name, help=_get_docstring_summary(job)
        )
        add_required_paths(
            stream_parser,
            "--source",
            "--output",
            *(["--data"] if name == "country-daily" else []),
        )
        stream_parser.add_argument(
            "--interval", help='such as "5 minutes"; without it, catch up and end'
        )
        stream_parser.add_argument(
            "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
        )
    return parser
