"""Select rows by their offset in days from a table's latest date.

The latest date is always global to the input, not per country or province.
"""

import datetime as dt
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    desc,
    lead,
    lit,
    sort_array,
)

from casetrends.functions.dates import date_literal
from casetrends.operators.dating import has_text_dates, parse_dates
from casetrends.operators.series import series_window

# Maximum number of distinct date strings in a pushed-down filter.
MAX_DATE_STRINGS = 1000


class Snapshot(NamedTuple):
    """The selected rows and the latest date as a literal (null if no row has a valid date)."""

    rows: DataFrame
    latest: Column


def latest_date(df: DataFrame) -> Column:
    """Return the maximum date as a scalar subquery that reads no count columns."""
    if has_text_dates(df):
        df = parse_dates(df.select("report_date").distinct())
    return df.agg(F.max("date")).scalar()


def distinct_dates(df: DataFrame, date_col: str = "date") -> list[dt.date]:
    """Collect a column's distinct dates in ascending order. The date range bounds the list size."""
    return df.agg(sort_array(collect_set(date_col))).first()[0]


def snapshot(
    df: DataFrame,
    days_back: Iterable[int] = (0,),
    max_date_strings: int = MAX_DATE_STRINGS,
) -> Snapshot:
    """Select the rows whose offset in days before the latest date is in ``days_back``.

    An initial job collects the most recent raw date strings. The matching ones are pushed down as
    a scan filter, so files and row groups for other days are skipped and their dates are never
    parsed. If there are too many distinct strings, this falls back to parsing every date.
    """
    date_col = col("report_date" if has_text_dates(df) else "date")
    date_strings = (
        df.select(date_col).distinct().withColumn("spelling", date_col.cast("string"))
    )
    recent_dates = (
        parse_dates(date_strings).dropna().orderBy(desc("date")).take(max_date_strings)
    )
    if not recent_dates:
        return Snapshot(parse_dates(df).filter(lit(False)), lit(None).cast("date"))

    latest = recent_dates[0].date
    offsets = list(days_back)
    ages = {row.spelling: (latest - row.date).days for row in recent_dates}
    if len(recent_dates) < max_date_strings or max(ages.values()) > max(offsets):
        df = df.filter(
            date_col.isin(
                [date_str for date_str, age in ages.items() if age in offsets]
            )
        )
    age = datediff(date_literal(latest), "date")
    return Snapshot(parse_dates(df).filter(age.isin(offsets)), date_literal(latest))


def latest_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows for the latest date of a table already aggregated by country.

    Reads the input once, whereas :func:`snapshot` would aggregate it twice. A single task finds the
    date from one row per key, so the keys must be low-cardinality, such as countries.
    """
    return (
        totals.withColumn("next_date", lead("date").over(series_window(keys)))
        .filter("next_date IS NULL")
        .withColumn("latest", F.max("date").over(Window.partitionBy()))
        .filter("date = latest")
        .drop("next_date", "latest")
    )
