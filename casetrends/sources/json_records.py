"""Read and write JSON Lines (one object per row) in parallel across executors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.types import StructType

# Null fields are omitted. JSON cannot represent infinite values, so they are written as strings.
_JSON_OPTIONS = {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"}


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in ``record``, using column names as field names."""
    return df.select(to_json(struct("*"), _JSON_OPTIONS).alias("record"))


def from_json_records(records_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse each ``record`` into typed columns, keeping its text. Malformed records fail the job."""
    parsed = from_json("record", schema, {**_JSON_OPTIONS, "mode": "FAILFAST"})
    return records_df.withColumn("decoded", parsed).select("decoded.*", "record")


def write_json_records(df: DataFrame, path: str) -> None:
    """Write the rows to a new directory of JSON files, failing if ``path`` already exists."""
    df.write.options(**_JSON_OPTIONS).json(path)


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a directory of JSON files into typed columns plus the raw ``record`` text."""
    return from_json_records(spark.read.text(path).toDF("record"), schema)
