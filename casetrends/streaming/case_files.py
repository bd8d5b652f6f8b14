"""Stream case files and append their cleaned rows to a table exactly once."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from casetrends.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    is_ship,
    standardize,
)
from casetrends.schema import TYPED_COLUMNS, TYPED_SCHEMA
from casetrends.sources.case_files import (
    ACCEPTED_COLUMNS,
    PARSED_SCHEMA,
    REJECTED_COLUMNS,
    archive_lines,
    file_lines,
    scan_text,
    parse_typed_lines,
    unread_files,
)
from casetrends.sources.commits import CommitLog
from casetrends.sources.inbox import CSV_GLOB, inbox_table, list_inbox
from casetrends.sources.layered import LayeredTable
from casetrends.sources.tables import is_parquet_path, read_paths, filter_by_outcome
from casetrends.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start,
    stream_id,
    stream_reader,
    stream_table,
)

_STORED_SCHEMA = f"{PARSED_SCHEMA}, active bigint, ship struct<{TYPED_SCHEMA}>"


class StreamOutputs(NamedTuple):
    """The cleaned case rows committed so far, plus the ship and rejected side outputs."""

    cases: DataFrame
    ships: DataFrame
    rejected: DataFrame


def stream_case_files(
    spark: SparkSession,
    source: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Ingest new case files from a CSV folder or an archive table (``*.parquet``).

    Each micro-batch is parsed once and committed with its stream and batch IDs, so replayed batches
    are skipped and a checkpoint that does not match the output raises an error. For a folder
    source, skipped files are recorded at startup and with every batch.
    """
    table, last_skipped_files = _lines_table(spark, output_dir), None
    if is_parquet_path(source):
        stream_df, to_lines = (
            stream_table(spark, source, "case_files", pace),
            archive_lines,
        )
    else:
        reader = stream_reader(spark, pace).option("pathGlobFilter", CSV_GLOB)
        stream_df, to_lines = scan_text(reader, source), file_lines

    def record_skipped_files() -> None:
        nonlocal last_skipped_files
        if is_parquet_path(source):
            return
        skipped_files = [
            (file, reason) for file, reason in list_inbox(spark, source) if reason
        ]
        if skipped_files != last_skipped_files:
            with _unread_log(spark, output_dir).write() as path:
                parse_typed_lines(
                    unread_files(inbox_table(spark, skipped_files))
                ).write.parquet(path)
            last_skipped_files = skipped_files

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_txn = table.note()
        txn = {"stream": stream_id(spark, table.path), "batch": batch_id}
        if last_txn == txn:
            return
        if last_txn != (txn | {"batch": batch_id - 1} if batch_id else None):
            raise RuntimeError(
                f"The checkpoint is at {txn}, but {table.path} ends with {last_txn}"
            )
        record_skipped_files()
        table.append(
            _route_and_clean(parse_typed_lines(to_lines(batch_df)), rules), txn
        )

    record_skipped_files()
    return start(stream_df, append_batch, table.path, pace)


def read_stream_outputs(spark: SparkSession, output_dir: str) -> StreamOutputs:
    """Read the outputs that :func:`stream_case_files` has committed so far."""
    lines_df = _lines_table(spark, output_dir).read()
    listing_path = _unread_log(spark, output_dir).latest()
    skipped_files_df = read_paths(
        spark, [listing_path] if listing_path else [], PARSED_SCHEMA
    )
    return StreamOutputs(
        cases=filter_by_outcome(lines_df, "accepted", [*ACCEPTED_COLUMNS, "active"]),
        ships=filter_by_outcome(lines_df, "ship", ["file_id", "line_no", "ship.*"]),
        rejected=filter_by_outcome(lines_df, "rejected", REJECTED_COLUMNS).union(
            skipped_files_df.select(*REJECTED_COLUMNS)
        ),
    )


def _lines_table(spark: SparkSession, output_dir: str) -> LayeredTable:
    return LayeredTable(
        spark, f"{output_dir}/lines", _STORED_SCHEMA, partition=col("outcome")
    )


def _unread_log(spark: SparkSession, output_dir: str) -> CommitLog:
    return CommitLog(spark, f"{output_dir}/unread_files")


def _route_and_clean(lines_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Tag ship rows with the ``ship`` outcome and copy their raw values, then clean all rows."""
    tagged_df = lines_df.withColumns(
        {
            "outcome": when(is_ship(rules), "ship").otherwise(col("outcome")),
            "ship": when(is_ship(rules), struct(*TYPED_COLUMNS)),
        }
    )
    return standardize(tagged_df, rules)
