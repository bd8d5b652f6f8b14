"""Segment each location's outbreak into waves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    datediff,
    desc,
    element_at,
    greatest,
    inline_outer,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from casetrends.models.repair import with_rolling_median
from casetrends.operators.series import series_window, aggregate_over_days
from casetrends.schema import LOCATION_KEY

SMOOTHING_DAYS = 7


def wave_segmentation(
    totals_df: DataFrame, ratio: float = 2.0, z_threshold: float = 3.0
) -> DataFrame:
    """Return one row per location and ``wave``, with its start, peak and end dates.

    New cases are the increases that no later report reverses, smoothed with a centred 7-day moving
    average. A trough separates two waves if the average on both sides reaches ``ratio`` times the
    trough and exceeds it by more than ``z_threshold`` standard deviations of a weekly count. Every
    new case belongs to exactly one wave. ``is_open`` flags a final wave that has not yet declined
    by a factor of ``ratio``.

    A location whose only increases were later reversed, or just offset an earlier decrease, gets a
    single row with a null ``wave`` and ``reason`` set to ``no_lasting_rise``.
    """
    window = series_window(LOCATION_KEY)
    half_width = SMOOTHING_DAYS // 2
    daily_df = (
        _with_monotone_total(totals_df)
        .withColumns(
            {
                "rose": col("confirmed") > lag("confirmed").over(window),
                "new_cases": col("lasting") - lag("lasting").over(window),
                "covered": datediff("date", lag("date").over(window)),
            }
        )
        .filter("new_cases IS NOT NULL")
        .withColumn(
            "rate",
            aggregate_over_days("sum(new_cases)", LOCATION_KEY, half_width, -half_width)
            / aggregate_over_days(
                "sum(covered)", LOCATION_KEY, half_width, -half_width
            ),
        )
    )

    # A location has at most one entry per calendar day, so the collected array fits in one row.
    series_df = daily_df.groupBy("province", "country").agg(
        sort_array(collect_list(struct("date", "new_cases", "rate"))).alias("days"),
        bool_or("rose").alias("rose"),
    )
    days_with_cases = F.filter("days", lambda day: day.new_cases > 0)
    labelled_df = (
        series_df.filter("rose")
        .withColumn("lows", _find_trough_dates(col("days"), ratio, z_threshold))
        .withColumn("last_rate", element_at("days", -1).rate)
        .select(*LOCATION_KEY, "lows", "last_rate", inline_outer(days_with_cases))
        .withColumn(
            "wave", size(F.filter("lows", lambda trough: trough < col("date"))) + 1
        )
    )
    waves_df = labelled_df.groupBy("province", "country", "wave").agg(
        F.min("date").alias("start_date"),
        F.min(struct(-col("rate"), "date")).date.alias("peak_date"),
        F.max("date").alias("end_date"),
        F.sum("new_cases").alias("size"),
        F.max("rate").alias("peak_daily_cases"),
        F.max("last_rate").alias("last_rate"),
    )
    wave_window = series_window(LOCATION_KEY).orderBy("start_date")
    is_elevated = col("last_rate") * ratio > col("peak_daily_cases")
    return waves_df.select(
        *LOCATION_KEY,
        when(col("size") > 0, row_number().over(wave_window)).alias("wave"),
        "start_date",
        "peak_date",
        "end_date",
        "size",
        "peak_daily_cases",
        (lead("start_date").over(wave_window).isNull() & is_elevated).alias("is_open"),
        when(col("size").isNull(), "no_lasting_rise").alias("reason"),
    )


def _with_monotone_total(totals_df: DataFrame) -> DataFrame:
    """Add ``lasting``: the minimum total from each date onward, ignoring short-lived outliers.

    A total of 0 or less after a positive one is treated as missing, not as a revision. An increase
    from the first day or on the last day has no data to contradict it, so it is not smoothed out.
    """
    window = series_window(LOCATION_KEY)
    positive_total = when(col("confirmed") > 0, col("confirmed"))
    filled_df = totals_df.withColumn(
        "counted", zeroifnull(last(positive_total, True).over(window))
    )
    smoothed_total = (
        when(lag("date").over(window).isNull(), least("steady", "counted"))
        .when(lead("date").over(window).isNull(), greatest("steady", "counted"))
        .otherwise(col("steady"))
    )
    smoothed_df = with_rolling_median(filled_df, "counted").withColumn(
        "level", smoothed_total
    )
    return smoothed_df.withColumn(
        "lasting", F.min("level").over(window.orderBy(desc("date")))
    )


def _find_trough_dates(days: Column, ratio: float, z_threshold: float) -> Column:
    """Find the dates between waves in one pass, tracking the current peak and the trough since."""

    def is_prominent(high: Column, low: Column) -> Column:
        return (high >= ratio * low) & (
            high - low > z_threshold * sqrt((high + low) / SMOOTHING_DAYS)
        )

    def make_state(
        peak: Column, low: Column, low_date: Column, troughs: Column
    ) -> Column:
        return struct(
            peak.alias("peak"),
            low.alias("low"),
            low_date.alias("low_date"),
            troughs.alias("found"),
        )

    def update_state(acc: Column, day: Column) -> Column:
        is_new_wave = is_prominent(day.rate, acc.low) & is_prominent(acc.peak, acc.low)
        updated_troughs = array_append(acc.found, acc.low_date)
        return (
            when(is_new_wave, make_state(day.rate, day.rate, day.date, updated_troughs))
            .when(
                day.rate > acc.peak, make_state(day.rate, day.rate, day.date, acc.found)
            )
            .when(
                day.rate < acc.low, make_state(acc.peak, day.rate, day.date, acc.found)
            )
            .otherwise(acc)
        )

    initial_state = make_state(
        lit(0.0), lit(0.0), days[0].date, array().cast("array<date>")
    )
    return aggregate(days, initial_state, update_state, lambda acc: acc.found)
