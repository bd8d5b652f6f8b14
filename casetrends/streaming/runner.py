"""Create file stream sources and start streaming queries."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from casetrends.schema import TABLE_SCHEMAS
from casetrends.sources.commits import CommitLog
from casetrends.sources.folders import Folder

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class TriggerConfig:
    """The trigger interval and micro-batch size of a stream.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one, it
    processes all available files and terminates, which suits scheduled jobs.
    """

    interval: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = TriggerConfig()


def stream_reader(spark: SparkSession, config: TriggerConfig) -> DataStreamReader:
    """Return a stream reader that caps the files per micro-batch, regardless of backlog size."""
    return spark.readStream.option("maxFilesPerTrigger", config.files_per_batch)


def stream_table(
    spark: SparkSession, path: str, table_name: str, config: TriggerConfig
) -> DataFrame:
    """Stream the Parquet files at ``path`` with the declared schema of ``table_name``."""
    if Folder(spark, path).is_file():
        # The file source requires a folder or a glob, so express a single file as a glob.
        parent, slash, file_name = path.rpartition("/")
        path = f"{parent}{slash}{{{file_name}}}"
    return stream_reader(spark, config).schema(TABLE_SCHEMAS[table_name]).parquet(path)


def start(
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    output_dir: str,
    config: TriggerConfig,
) -> StreamingQuery:
    """Start or resume a query that passes each micro-batch's new or updated rows to ``sink``.

    Fails if the output has commits but no checkpoint, since the input already processed is unknown.
    """
    spark = stream_df.sparkSession
    if CommitLog(spark, output_dir).count() and stream_id(spark, output_dir) is None:
        raise RuntimeError(
            f"The checkpoint of {output_dir} is lost; restore it or start afresh"
        )
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def stream_id(spark: SparkSession, output_dir: str) -> str | None:
    """Return the query ID, which is stable across restarts, or None if there is no checkpoint."""
    checkpoint = Folder(spark, f"{output_dir}/_checkpoint")
    if not checkpoint.names("metadata"):
        return None
    return json.loads(checkpoint.read_text("metadata"))["id"]


def with_state_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a copy of the session whose streams use ``num_partitions`` state store partitions.

    A stream commits one state store per shuffle partition in every micro-batch. With a cluster's
    thousands of partitions, that overhead would dominate for state keyed by country and date.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(_SHUFFLE_PARTITIONS, num_partitions)
    return session
