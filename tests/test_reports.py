"""Tests for report boundary conditions, using synthetic time series."""

import itertools

from pyspark.sql.functions import datediff, get, lit, unix_date

from casetrends.reports import charts, locations, quality, trends, world
from tests.support import make_cases, day, to_sorted_rows, session_with_settings


def test_correlation_is_null_for_constant_series_across_partitions(spark):
    session = session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    series = {str(location_id): [n * n for n in range(60)] for location_id in range(12)}
    constant_daily_deaths_df = make_cases(session, series).withColumn(
        "deaths", unix_date("date")
    )
    actual_df = trends.death_lag_correlation(
        locations.location_daily(constant_daily_deaths_df)
    )
    assert to_sorted_rows(
        actual_df.filter("correlation IS NOT NULL").select("lag_days")
    ) == [(0,)]


def test_death_correlation_peaks_at_true_lag(spark):
    totals = list(itertools.accumulate(n * n * n % 37 for n in range(60)))
    lagged_total = get(lit([0] * 9 + totals), datediff("date", lit(day(0))))
    cases_df = make_cases(spark, {"A": totals}).withColumn("deaths", lagged_total)
    actual_df = trends.death_lag_correlation(locations.location_daily(cases_df))
    assert to_sorted_rows(
        actual_df.filter("correlation > 0.9999").select("lag_days", "n_pairs")
    ) == [(9, 51)]


def test_case_free_run_requires_14_consecutive_days_after_first_report(spark):
    series = {
        "just long enough": [5] * 15,
        "a day short": [5] * 14,
        "interrupted": [5] * 10 + [None] + [5] * 9,
        "never affected": [0] * 20,
        "revised down": list(range(30, 10, -1)),
    }
    assert to_sorted_rows(
        trends.case_free_runs(make_cases(spark, series)).drop("country")
    ) == [
        ("just long enough", day(1), day(14), 14, False),
        ("revised down", day(1), day(19), 19, True),
    ]


def test_spike_must_exceed_10x_median_of_at_least_7_days(spark):
    baseline = list(range(0, 14, 2))
    series = {
        "above": [*baseline, 12 + 21],
        "on the line": [*baseline, 12 + 20],
        "too early": [*baseline[:-1], 999],
        "from nothing": [0] * 7 + [11],
    }
    daily_df = locations.location_daily(make_cases(spark, series))
    assert to_sorted_rows(quality.backlog_spikes(daily_df).drop("country")) == [
        ("above", day(7), 21, 2.0, 7),
        ("from nothing", day(7), 11, 0.0, 7),
    ]


def test_gap_detection_and_forward_fill_do_not_treat_zero_as_missing(spark):
    cases_df = make_cases(spark, {"A": [None, 4, None, None, 0], "B": [1] * 7})
    assert to_sorted_rows(quality.reporting_gaps(cases_df).drop("country")) == [
        ("A", day(2), day(3), 2, False),
        ("A", day(5), day(6), 2, True),
    ]
    filled_df = trends.filled_location_series(cases_df).filter("province = 'A'")
    assert [
        row[1] for row in to_sorted_rows(filled_df.select("date", "confirmed"))
    ] == [4, 4, 4, 0, 0, 0]


def test_shares_are_null_when_total_is_zero(spark):
    cases_df = make_cases(spark, {"A": [3], "B": [-3]})
    assert (
        to_sorted_rows(locations.location_ranking(cases_df).select("running_share"))
        == [(None,)] * 2
    )
    composition_df = charts.latest_composition(world.world_totals(cases_df))
    assert to_sorted_rows(composition_df.select("share")) == [(None,)] * 3


def test_calendar_filters_by_year(spark):
    daily_df = world.world_new_cases(
        world.world_totals(make_cases(spark, {"A": range(362)}))
    )
    assert to_sorted_rows(charts.with_calendar_position(daily_df, year=2021)) == [
        (day(361), 2021, 0, 4, 1)
    ]
