"""Read the population lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetrends.sources.tables import is_parquet_path


def read_population(spark: SparkSession, path: str) -> DataFrame:
    """Read the first two columns of a CSV file or Parquet table as country and population.

    CSV input needs a header. Column names and extra columns are ignored. A population that cannot
    be parsed becomes null.
    """
    if is_parquet_path(path):
        raw_df = spark.read.parquet(path)
        raw_df = raw_df.select(
            raw_df[0].alias("country"), raw_df[1].alias("population")
        )
    else:
        raw_df = spark.read.csv(
            path,
            "country string, population string",
            header=True,
            escape='"',
            multiLine=True,
        ).fillna({"country": ""})
    return raw_df.select(
        "country", col("population").try_cast("bigint").alias("population")
    )
