"""Read and write CSV reports that are globally sorted when read in file name order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from casetrends.functions.dates import week_start
from casetrends.sources.folders import Folder
from casetrends.workspace import broadcast_if_small, materialize, with_scan_order

# These options let strings round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads empty strings as null by default, so use a null marker that never occurs in the data.
_UNUSED_NULL_MARKER = "\uffff"
_PARTITION_COLUMN = "_day"
# Spark's partition folder name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_sorted_csv(rows: DataFrame, order: Sequence[Column | str], path: str) -> None:
    """Sort the rows globally and write each range partition as a numbered CSV with a header."""
    rows.orderBy(*order).write.options(**CSV_OPTIONS).csv(path)


def write_daily_csv(rows: DataFrame, order: Sequence[Column | str], path: str) -> None:
    """Write time series like :func:`write_sorted_csv`, in single-day files named by date.

    ``order`` must start with the name of a date column with years between 1 and 9999. Rows are
    range-partitioned by week and the remaining sort keys. A series changes little from day to day,
    so colocating a week of its rows gives better shuffle compression than partitioning by day.
    """
    date_col, *sort_keys = order
    staging_dir = f"{path}/_days"
    # Range partitioning scans the input twice: once to sample the bounds and once to shuffle.
    rows = materialize(rows)
    (
        rows.repartitionByRange(week_start(col(date_col)), *sort_keys)
        .withColumn(_PARTITION_COLUMN, col(date_col))
        .sortWithinPartitions(_PARTITION_COLUMN, *sort_keys)
        .write.partitionBy(_PARTITION_COLUMN)
        .options(**CSV_OPTIONS)
        .csv(staging_dir)
    )
    output_folder = Folder(rows.sparkSession, path)
    staged_files = Folder(rows.sparkSession, staging_dir).matches(
        f"{_PARTITION_COLUMN}=*/part-*"
    )
    for file in staged_files:
        file_name = file.rpartition(f"/{_PARTITION_COLUMN}=")[2].replace("/", "-")
        output_folder.move_here(file, file_name.replace(_NULL_PARTITION, "0000-00-00"))
    if not staged_files:
        rows.limit(0).write.options(**CSV_OPTIONS).csv(path, mode="append")


def read_in_stored_order(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a sorted CSV folder, adding each record's ``file_name`` and 1-based ``position``."""
    records_df = spark.read.options(**CSV_OPTIONS).csv(
        path, schema, multiLine=True, mode="FAILFAST", nullValue=_UNUSED_NULL_MARKER
    )
    indexed_df = with_scan_order(records_df.select("_metadata.file_name", "*"))
    # The unpartitioned window runs in one task, but sees just one row per file (one per write task).
    preceding_rows = F.sum("n").over(Window.orderBy("file_name")) - col("n")
    offsets_df = materialize(
        indexed_df.groupBy("file_name")
        .agg(F.min("row").alias("first_row"), count("*").alias("n"))
        .select("file_name", (preceding_rows + 1 - col("first_row")).alias("offset"))
    )
    joined_df = indexed_df.join(broadcast_if_small(offsets_df), "file_name")
    return joined_df.select(
        expr("row + offset AS position"), "file_name", *schema.names
    )
