"""Time series operators for cumulative totals and daily changes per key.

Rows are always aggregated by key and date first. Each series then has at most one row per day, so
the windows here are not affected by hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lag, when

from casetrends.functions.counts import clamp_negative
from casetrends.functions.ratios import per_100, rate_per_100
from casetrends.operators.dating import filter_valid_dates, has_text_dates, parse_dates
from casetrends.schema import CHANGE_COLUMNS, COUNT_COLUMNS, REPORTED_COLUMNS

# Maps each outcome ratio to its (numerator, denominator) columns.
RATIOS = {
    "deaths_per_100_cases": ("deaths", "confirmed"),
    "recovered_per_100_cases": ("recovered", "confirmed"),
    "deaths_per_100_recovered": ("deaths", "recovered"),
}
WEEK_COLUMNS = ("confirmed_last_week", "week_change", "week_pct_increase")


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum each measure, keeping its column name."""
    return df.groupBy(*keys).agg(*(expr(f"sum({name}) AS {name}") for name in measures))


def preaggregate_by_raw_date(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pre-aggregate by raw date string, so each is parsed once per key instead of once per row.

    This helps with low-cardinality keys. Input that already has ``date`` is returned unchanged.
    """
    if not has_text_dates(df):
        return df
    return parse_dates(sum_by(df, [*keys, "report_date"], measures))


def total_by_day(
    df: DataFrame, keys: Sequence[str] = (), measures: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Sum the measures by key and date, dropping rows without a valid date."""
    preaggregated = filter_valid_dates(preaggregate_by_raw_date(df, keys, measures))
    if keys and has_text_dates(df):
        # The rows are pre-aggregated, so this sum and downstream windows can share one shuffle.
        preaggregated = preaggregated.repartition(*keys)
    return sum_by(preaggregated, [*keys, "date"], measures)


def sort_keys(keys: Sequence[str]) -> list[str]:
    """Return the keys most granular first, so Spark resolves most comparisons by sort prefix."""
    return list(reversed(keys))


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a date-ordered window per key. Without keys, use it only on one row per date."""
    return Window.partitionBy(*sort_keys(keys)).orderBy("date")


def aggregate_over_days(
    agg_expr: str, keys: Sequence[str], max_lag: int | None, min_lag: int = 0
) -> Column:
    """Apply a SQL aggregate per key over the range ``max_lag`` to ``min_lag`` calendar days back.

    ``None`` means unbounded preceding, and a negative lag looks ahead. The frame is written in SQL
    because only SQL can range over the date itself and so share a sort with :func:`series_window`.
    """
    start = "UNBOUNDED" if max_lag is None else max_lag
    return expr(
        f"{agg_expr} OVER (PARTITION BY {', '.join(sort_keys(keys))} ORDER BY date "
        f"RANGE BETWEEN {start} PRECEDING AND {min_lag} PRECEDING)"
    )


def value_as_of(col_name: str, keys: Sequence[str], days: int) -> Column:
    """Return a column's value in the key's latest row at least ``days`` earlier, or null."""
    return aggregate_over_days(f"last({col_name})", keys, None, days)


def with_changes(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[str] = REPORTED_COLUMNS
) -> DataFrame:
    """Add each measure's raw change from the key's previous row; null for the first row."""
    window = series_window(keys)
    return totals.withColumns(
        {CHANGE_COLUMNS[name]: col(name) - lag(name).over(window) for name in measures}
    )


def with_reported_changes(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[str] = REPORTED_COLUMNS
) -> DataFrame:
    """Add changes for reporting: 0 for a key's first row, and negative new cases clamped to 0."""
    return (
        with_changes(totals, keys, measures)
        .fillna(0, [CHANGE_COLUMNS[name] for name in measures])
        .withColumn("new_cases", clamp_negative(col("new_cases")))
    )


def with_ratios(totals: DataFrame, names: Sequence[str] = tuple(RATIOS)) -> DataFrame:
    """Add the named outcome ratios."""
    return totals.withColumns(
        {name: rate_per_100(*map(col, RATIOS[name])) for name in names}
    )


def with_week_change(
    totals: DataFrame, keys: Sequence[str], days: int = 7
) -> DataFrame:
    """Compare ``confirmed`` with the row exactly ``days`` earlier; null if there is none."""
    previous = col("confirmed_last_week")
    change = col("confirmed") - previous
    return totals.withColumn(
        "confirmed_last_week", aggregate_over_days("max(confirmed)", keys, days, days)
    ).withColumns(
        {"week_change": change, "week_pct_increase": per_100(change, previous)}
    )


def outbreak_spans(
    daily: DataFrame, keys: Sequence[str], has_cases: Column, *extra_aggs: Column
) -> DataFrame:
    """Return each key's span from its first day with cases to the day after its last increase.

    Keys with no cases are dropped. Keys with no increase have null ``finish_date`` and ``days``.
    Any ``extra_aggs`` are computed in the same pass.
    """
    date = col("date")
    return (
        daily.groupBy(*keys)
        .agg(
            F.min(when(has_cases, date)).alias("start_date"),
            date_add(F.max(when(col("new_cases") > 0, date)), 1).alias("finish_date"),
            *extra_aggs,
        )
        .filter("start_date IS NOT NULL")
        .withColumn("days", datediff("finish_date", "start_date"))
    )
