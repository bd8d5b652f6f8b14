"""Ingestion audit for delivered case files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, sha2

from casetrends.operators.skew import join_skewed
from casetrends.sources.case_files import archive_lines, parse_typed_lines

_LINE_COUNTS = {
    "n_lines": "outcome != 'header'",
    "n_accepted": "outcome = 'accepted'",
    "n_rejected": "outcome = 'rejected'",
    "n_undated": "outcome = 'accepted' AND date IS NULL",
    "n_bad_counts": "has_bad_count",
}


def line_counts(parsed_lines: DataFrame) -> DataFrame:
    """Return each file's header validity and data line counts by parse outcome."""
    return parsed_lines.groupBy("file_id").agg(
        expr("bool_or(outcome = 'header' AND reason IS NULL)").alias("header_ok"),
        *(
            expr(f"count_if({condition})").alias(name)
            for name, condition in _LINE_COUNTS.items()
        ),
    )


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Find non-empty files that duplicate an earlier file, with the first file's ID as ``copy_of``.

    Only digests are shuffled, and the first ID is found by aggregation, so the copies of a
    heavily duplicated file are never collected into one task.
    """
    digests = archive.filter("csv_text != ''").select(
        "file_id", sha2("csv_text", 256).alias("digest")
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("file_id").alias("copy_of"), count("*").alias("n_files"))
        .filter("n_files > 1")
    )
    duplicates = join_skewed(digests, duplicate_groups, "digest").filter(
        "copy_of < file_id"
    )
    return duplicates.select("file_id", "copy_of")


def case_files_audit(archive: DataFrame) -> DataFrame:
    """Return each archived file's line counts and the earlier file it duplicates, if any."""
    counts = line_counts(parse_typed_lines(archive_lines(archive)))
    return counts.join(find_duplicate_files(archive), "file_id", "left")
