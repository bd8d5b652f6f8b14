"""Manage intermediate data in shared storage so that it survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 2**20


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="casetrends-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint and return the checkpointed DataFrame."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def with_scan_order(scan_df: DataFrame) -> DataFrame:
    """Add a ``row`` ID that increases within each split of a file scan and is stable across jobs.

    Spark sizes file splits by core count, which can change between jobs. Going through the scan's
    JVM-side RDD pins the splits. Nothing is persisted: each job reads the files again.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    pinned_df = DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )
    return pinned_df.withColumn("row", monotonically_increasing_id())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialized DataFrame if it is within the size limit.

    Spark cannot predict the size of an aggregate and would shuffle the other side of the join
    before learning it. A DataFrame over the limit falls back to a regular shuffle join.
    """
    return broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Triggers a Spark job to measure it."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= MAX_BROADCAST_BYTES
