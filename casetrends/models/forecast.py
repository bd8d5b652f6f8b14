"""Forecast next week's new cases per location with a model trained on all locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    expm1,
    expr,
    first,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    when,
)

from casetrends.functions.counts import clamp_negative
from casetrends.functions.vectors import middle_of
from casetrends.operators.least_squares import fit_linear
from casetrends.operators.series import series_window, value_as_of
from casetrends.operators.snapshots import latest_date
from casetrends.reports.locations import drop_missing_country, location_totals
from casetrends.schema import LOCATION_KEY
from casetrends.workspace import materialize

DAYS_PER_WEEK = 7

# Pairs of lags in days. The increase in the total between each pair is a model feature.
_LAG_WINDOWS = ((0, 2), (0, 4), (0, 7), (7, 14), (14, 21))
_FEATURE_EXPRS = (
    "1",
    "log1p(level_0)",
    *(
        f"log1p(greatest(level_{end_lag} - level_{start_lag}, 0))"
        for end_lag, start_lag in _LAG_WINDOWS
    ),
)
_LAST_WEEK_EXPR = "log1p(greatest(level_0 - level_7, 0))"


def next_week_forecast(cases: DataFrame, held_out_weeks: int = 1) -> DataFrame:
    """Return each location's predicted and actual increase for the week after a cutoff date.

    The cutoff is ``held_out_weeks`` before the latest date; with 0 this is a true forecast and
    ``actual_rise`` is null. A location must have rows on the cutoff date and one week earlier.

    A single regression, pooled over all locations and earlier weeks, models the week-over-week
    change on a log scale. To prevent data leakage, features use no future values and training
    includes only weeks that ended by the cutoff.
    """
    examples = materialize(_build_weekly_examples(cases, held_out_weeks))
    train_df = examples.filter("days_to_cut_off > 0 AND confirmed = level_0").dropna()
    correction = fit_linear(
        train_df, _FEATURE_EXPRS, f"log1p(actual_rise) - {_LAST_WEEK_EXPR}"
    )

    # An outlier in the cutoff date's total reverts within a week, which affects the increase.
    expected = expm1(least(expr(_LAST_WEEK_EXPR) + correction, log(lit(2.0**63))))
    predicted = greatest(expected + col("level_0") - col("confirmed"), lit(0.0))
    return examples.filter("days_to_cut_off = 0").select(
        *LOCATION_KEY, "last_rise", "actual_rise", predicted.alias("predicted_rise")
    )


def forecast_scores(forecast: DataFrame) -> DataFrame:
    """Compute held-out mean squared log error for the model and a repeat-last-week baseline."""

    def msle(col_name: str) -> Column:
        return avg(F.pow(log1p(col_name) - log1p("actual_rise"), 2))

    return forecast.agg(
        count("actual_rise").alias("n_held_out"),
        msle("predicted_rise").alias("model_error"),
        msle("last_rise").alias("baseline_error"),
    )


def _build_weekly_examples(cases: DataFrame, held_out_weeks: int) -> DataFrame:
    """Build lag features and next-week labels per location, at weekly intervals from the cutoff."""
    window = series_window(LOCATION_KEY)
    total = col("confirmed")
    median = middle_of(
        total, *(coalesce(F.lag(total, lag).over(window), total) for lag in (1, 2))
    )
    # A total far from the median of the last three is a missing, duplicated or mistyped count.
    is_plausible = expr("confirmed BETWEEN 0.8D * usual AND 1.5D * usual + 10")
    level = greatest(when(is_plausible, total).otherwise(col("usual")), lit(0))
    first_level = first("level_0").over(window)
    lagged_levels = {
        f"level_{days}": coalesce(
            value_as_of("level_0", LOCATION_KEY, days), first_level
        )
        for _, days in _LAG_WINDOWS
    }

    def weekly_increase(offset: int) -> Column:
        is_adjacent_week = (
            datediff(lead("date", offset).over(window), "date")
            == offset * DAYS_PER_WEEK
        )
        return when(
            is_adjacent_week,
            clamp_negative(offset * (lead(total, offset).over(window) - total)),
        )

    cutoff = date_sub(
        latest_date(drop_missing_country(cases)), held_out_weeks * DAYS_PER_WEEK
    )
    return (
        location_totals(cases)
        .select(*LOCATION_KEY, "date", total, median.alias("usual"))
        .withColumn("level_0", level)
        .withColumns(lagged_levels)
        .withColumn("days_to_cut_off", datediff(cutoff, "date"))
        .filter(col("days_to_cut_off") % DAYS_PER_WEEK == 0)
        .withColumns(
            {"last_rise": weekly_increase(-1), "actual_rise": weekly_increase(1)}
        )
        .filter("last_rise IS NOT NULL")
    )
