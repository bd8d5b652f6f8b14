"""Read and write Parquet tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetrends.schema import TABLE_SCHEMAS

# A data folder path, or a mapping of table names to DataFrames.
TableSource = str | Mapping[str, DataFrame]


def table_path(data_dir: TableSource, table_name: str) -> str:
    """Return a table's path in a data folder. The path may be a single file or a folder."""
    if isinstance(data_dir, Mapping):
        raise ValueError(f"This query needs a data folder with the table {table_name}")
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: TableSource, table_name: str
) -> DataFrame:
    """Read an input table from a data folder or table mapping."""
    if isinstance(data_dir, Mapping) and table_name in data_dir:
        return data_dir[table_name]
    return read_table_at(spark, table_path(data_dir, table_name), table_name)


def read_table_at(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the declared schema of ``table_name``, avoiding schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def is_parquet_path(path: str) -> bool:
    """Return whether an input path refers to a Parquet table rather than CSV."""
    return path.rstrip("/").endswith(".parquet")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so scans need no Python workers."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def read_paths(
    spark: SparkSession, paths: Sequence[str], schema: str, **options: str
) -> DataFrame:
    """Read the ``schema`` columns from Parquet folders. An empty ``paths`` yields no rows."""
    if not paths:
        return literal_table(spark, [], schema)
    fields = StructType.fromDDL(schema)
    return (
        spark.read.schema(fields)
        .options(**options)
        .parquet(*paths)
        .select(*fields.names)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new table and read it back. Fails if ``path`` already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filter_by_outcome(df: DataFrame, outcome: str, columns: Sequence[str]) -> DataFrame:
    """Filter rows by ``outcome``. Partition pruning applies if the table is partitioned by it."""
    return df.where(col("outcome") == outcome).select(*columns)
