"""Parse the report dates of case rows.

Case rows have either a parsed ``date`` or the raw ``report_date`` string. Parsing costs more than
the rest of a scan, so cleaning skips it and each consumer parses as late as possible. DataFrames
that already have a ``date`` column are not parsed again.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, coalesce, col, explode

from casetrends.functions.dates import parse_report_date

# Date strings resolved by lookup instead of parsing: four formats for 3,653 days. These settings
# affect only performance and give the broadcast table a fixed size.
_COMMON_DATE_FORMATS = ("M/d/yy", "MM/dd/yy", "M/d/yyyy", "yyyy-MM-dd")
_LOOKUP_START_DATE = dt.date(2019, 1, 1)
_LOOKUP_DAYS = 3653


def has_text_dates(df: DataFrame) -> bool:
    """Return whether the report dates still need to be parsed."""
    return "date" not in df.columns


def with_date(df: DataFrame) -> DataFrame:
    """Replace ``report_date`` with ``date``, which is null if the string is not a valid date."""
    if not has_text_dates(df):
        return df
    return (
        df.join(broadcast(_build_date_lookup(df.sparkSession)), "report_date", "left")
        .withColumn("date", coalesce("date", parse_report_date(col("report_date"))))
        .drop("report_date")
    )


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Parse dates if needed and keep the rows with a non-null ``date``."""
    return with_date(df).filter("date IS NOT NULL")


def parse_dates(df: DataFrame) -> DataFrame:
    """Parse like :func:`with_date` but skip the lookup, for inputs too small to benefit from it."""
    if not has_text_dates(df):
        return df
    # Predicate pushdown would copy the parsing expression into a filter, even below an aggregation
    # meant to reduce the rows to parse. The generator acts as a pushdown barrier.
    parsed_date = explode(array(parse_report_date(col("report_date"))))
    return df.withColumn("date", parsed_date).drop("report_date")


def _build_date_lookup(spark: SparkSession) -> DataFrame:
    format_exprs = ", ".join(
        f"date_format(date, '{fmt}')" for fmt in _COMMON_DATE_FORMATS
    )
    return (
        spark.range(_LOOKUP_DAYS, numPartitions=1)
        .selectExpr(f"DATE '{_LOOKUP_START_DATE}' + int(id) AS date")
        .selectExpr(
            "date", f"explode(array_distinct(array({format_exprs}))) AS report_date"
        )
    )
