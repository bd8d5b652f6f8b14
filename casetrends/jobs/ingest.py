"""Ingest case files, the population list and chart payloads into typed tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from casetrends.sources.case_files import (
    ACCEPTED_COLUMNS,
    PARSED_SCHEMA,
    REJECTED_COLUMNS,
    read_lines,
    parse_typed_lines,
)
from casetrends.sources.commits import CommitLog, replace_output
from casetrends.sources.payloads import decode_payloads
from casetrends.sources.population import read_population
from casetrends.sources.tables import filter_by_outcome, write_table


class IngestResult(NamedTuple):
    """The accepted and rejected records written by a load."""

    accepted: DataFrame
    rejected: DataFrame


def convert_case_files(spark: SparkSession, source: str, path: str) -> IngestResult:
    """Parse the case files at ``source`` into a new table at ``path``.

    Typed rows and rejected lines are written in a single pass, partitioned by ``outcome``.
    """
    return _split_by_outcome(
        write_table(parse_typed_lines(read_lines(spark, source)), path, ["outcome"])
    )


def ingest_case_files(spark: SparkSession, source: str, table_dir: str) -> IngestResult:
    """Incrementally load new case files into ``table_dir`` and return the table's full contents.

    Each load is a single commit, so the next run retries an interrupted load. Processed files are
    tracked by their stored header lines or, for unread files, by rejected rows with no line number.
    """
    commit_log = CommitLog(spark, table_dir)
    with commit_log.write() as path:
        processed_files_df = None
        if commit_log.count():
            non_data_df = commit_log.read_all(PARSED_SCHEMA).filter(
                "outcome != 'accepted'"
            )
            processed_files_df = non_data_df.filter(
                "outcome = 'header' OR line_no IS NULL"
            ).select("file_id")
        parse_typed_lines(
            read_lines(spark, source, processed_files_df)
        ).write.partitionBy("outcome").parquet(path)
    return read_ingested(spark, table_dir)


def read_ingested(spark: SparkSession, table_dir: str) -> IngestResult:
    """Read the typed rows and rejected lines from all committed loads."""
    return _split_by_outcome(CommitLog(spark, table_dir).read_all(PARSED_SCHEMA))


def ingest_population(spark: SparkSession, source: str, table_dir: str) -> DataFrame:
    """Replace the population table with the names and populations in ``source`` and return it."""
    with replace_output(spark, table_dir) as path:
        return write_table(read_population(spark, source), path)


def ingest_payloads(payloads_df: DataFrame, chart: str, table_dir: str) -> IngestResult:
    """Decode and store a chart's payloads; return the records and the IDs of malformed payloads."""
    with replace_output(payloads_df.sparkSession, table_dir) as path:
        written_df = write_table(decode_payloads(payloads_df, chart), path, ["outcome"])
    return IngestResult(
        accepted=filter_by_outcome(
            written_df, "accepted", written_df.drop("outcome").columns
        ),
        rejected=filter_by_outcome(written_df, "rejected", ["payload_id"]),
    )


def _split_by_outcome(parsed_df: DataFrame) -> IngestResult:
    return IngestResult(
        accepted=filter_by_outcome(parsed_df, "accepted", ACCEPTED_COLUMNS),
        rejected=filter_by_outcome(parsed_df, "rejected", REJECTED_COLUMNS),
    )
