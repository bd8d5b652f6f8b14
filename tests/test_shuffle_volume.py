"""Tests for the shuffle volume of jobs that store or publish the case table."""

import csv
import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, median

from casetrends.jobs import corrections
from casetrends.jobs.exports import export_sorted
from casetrends.operators.key_filter import split_by_keys
from casetrends.operators.medians import exact_min_median_max
from casetrends.plans.deliveries import sorted_report_export
from casetrends.plans.inputs import cleaned_reports
from casetrends.plans.locations import curves_since_100_cases
from casetrends.plans.quality import curated_case_table
from casetrends.plans.updates import country_daily_refresh
from casetrends.reports.locations import (
    preaggregate_hot_locations,
    location_daily,
    location_totals,
)
from casetrends.reports.trends import curves_since_threshold
from casetrends.schema import LOCATION_KEY, LOCATION_DATE_KEY, TABLE_SCHEMAS
from casetrends.sources.commits import current_output
from casetrends.sources.sorted_csv import write_daily_csv, write_sorted_csv
from casetrends.sources.tables import literal_table, read_table
from casetrends.workspace import materialize
from tests.support import (
    assert_same_table,
    day,
    expected,
    to_sorted_rows,
    session_with_settings,
    measure_shuffle_write,
    collect_stage_metrics,
    write_data_folder,
)

N_PROVINCES, N_DAYS = 1000, 42
N_REPORTS = N_PROVINCES * N_DAYS
EMPTY_TABLES = dict.fromkeys(TABLE_SCHEMAS, ())


@pytest.fixture(scope="module")
def series_dir(spark, tmp_path_factory) -> str:
    """Write synthetic cumulative time series, each with a correction for one day."""
    rng = random.Random(0)
    issued_at = dt.datetime(2020, 6, 1)
    reports, updates = [], []
    for province_id in range(N_PROVINCES):
        location = (f"{rng.getrandbits(64):x}", f"Land {province_id % 3}")
        total = rng.randrange(10**5)
        for day_offset in range(N_DAYS):
            total += rng.randrange(50)
            reports.append(
                (
                    *location,
                    0.0,
                    0.0,
                    str(day(day_offset)),
                    total,
                    total // 50,
                    total / 2,
                )
            )
        updates.append(
            (
                province_id,
                issued_at,
                *location,
                str(day(province_id % N_DAYS)),
                7,
                1,
                2.0,
            )
        )
    tables = {
        "case_reports": rng.sample(reports, len(reports)),
        "case_updates": updates,
    }
    return write_data_folder(tmp_path_factory.mktemp("series"), EMPTY_TABLES | tables)


@pytest.fixture(scope="module")
def faulty_dir(spark, tmp_path_factory) -> str:
    """Write synthetic reports with duplicates and missing names, dates and counts."""
    reports = [
        (None, "Arden", str(day(0)), 200, 2, 1.0),
        ("", "Arden", str(day(0)), 50, None, None),
        (None, "Arden", str(day(2)), None, None, None),
        *[("Brae", "Arden", str(day(0)), 60, 1, 0.0)] * 2,
        ("Brae", "Arden", str(day(2)), -1, 3, float("nan")),
        ("Brae", "Arden", None, 999, 9, 9.0),
        ("Brae", None, str(day(1)), 999, 9, 9.0),
        (None, None, None, None, None, None),
    ]
    rows = [(*report[:2], None, None, *report[2:]) for report in reports]
    return write_data_folder(
        tmp_path_factory.mktemp("faulty"), EMPTY_TABLES | {"case_reports": rows}
    )


@pytest.fixture
def keys_too_large_to_broadcast(monkeypatch) -> None:
    monkeypatch.setattr("casetrends.workspace.MAX_BROADCAST_BYTES", 10 * N_PROVINCES)


def test_init_case_table_shuffles_once_and_limits_file_count(
    spark, series_dir, tmp_path
):
    cases_df = cleaned_reports(spark, series_dir)
    n_shuffled, _ = measure_shuffle_write(
        spark, lambda: corrections.init_case_table(cases_df, str(tmp_path))
    )
    assert N_REPORTS <= n_shuffled < 1.1 * N_REPORTS
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list(tmp_path.rglob("*.parquet"))) < N_DAYS // 7 + n_partitions


@pytest.mark.usefixtures("keys_too_large_to_broadcast")
def test_read_after_large_merge_shuffles_only_affected_rows(
    spark, series_dir, tmp_path
):
    corrections.init_case_table(cleaned_reports(spark, series_dir), str(tmp_path))
    merged_df = corrections.merge_updates(
        read_table(spark, series_dir, "case_updates"), str(tmp_path)
    )
    n_shuffled, _ = measure_shuffle_write(spark, merged_df.toArrow)
    assert N_PROVINCES <= n_shuffled < 5 * N_PROVINCES
    assert_same_table(merged_df, expected("case_table_upsert", series_dir))


@pytest.mark.usefixtures("keys_too_large_to_broadcast")
def test_large_refresh_avoids_shuffling_unchanged_reports(spark, series_dir):
    session = session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    results = []
    n_shuffled, _ = measure_shuffle_write(
        spark, lambda: results.append(country_daily_refresh(session, series_dir))
    )
    assert N_PROVINCES <= n_shuffled < N_REPORTS / 4
    assert_same_table(results[0], expected("country_daily_refresh", series_dir))


@pytest.mark.parametrize("limit, most_contested", [(2**20, 600), (-1, 20_000)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, limit, most_contested
):
    monkeypatch.setattr("casetrends.workspace.MAX_BROADCAST_BYTES", limit)
    df = spark.range(20_000).selectExpr(
        "id", "nullif(id, 0) AS n", "string(nullif(id % 3, 0)) s"
    )
    candidates_df, unmatched_df = split_by_keys(
        df, df.filter("id % 40 = 0").select("s", "n")
    )
    assert unmatched_df.filter("id % 40 = 0").count() == 0
    assert candidates_df.count() <= most_contested
    assert_same_table(candidates_df.union(unmatched_df), df)


def test_preaggregating_hot_locations_preserves_totals(spark, odd_dir):
    def get_max_rows_per_location(df) -> int:
        return df.groupBy(*LOCATION_KEY).count().selectExpr("max(count)").first()[0]

    cases_df = cleaned_reports(spark, odd_dir)
    preaggregated_df = preaggregate_hot_locations(cases_df)
    assert (
        get_max_rows_per_location(preaggregated_df)
        < get_max_rows_per_location(cases_df) / 10
    )
    assert_same_table(location_totals(preaggregated_df), location_totals(cases_df))


def test_sorted_export_shuffles_once_for_series_and_once_to_sort(spark, series_dir):
    n_shuffled, _ = measure_shuffle_write(
        spark, lambda: sorted_report_export(spark, series_dir).toArrow()
    )
    assert 2 * N_REPORTS <= n_shuffled < 2.1 * N_REPORTS


def test_sorted_export_computes_series_once(spark, series_dir):
    stages = collect_stage_metrics(
        spark, lambda: sorted_report_export(spark, series_dir).toArrow()
    )
    # Two report scans (hot key detection, aggregation) and two CSV scans (row counts, row numbers).
    assert sum(stage.inputRecords() >= N_REPORTS for stage in stages) == 4
    assert sum(stage.shuffleReadRecords() for stage in stages) < 2.1 * N_REPORTS


def test_sorted_export_sums_duplicates_and_fills_missing_values(spark, faulty_dir):
    assert to_sorted_rows(
        sorted_report_export(spark, faulty_dir).drop("file_name")
    ) == [
        (1, "Arden", "", day(0), 250, 2, 1, 197, 0, 0, 0),
        (2, "Arden", "Brae", day(0), 120, 2, 0, 118, 0, 0, 0),
        (3, "Arden", "", day(2), 0, 0, 0, 0, 0, -2, -1),
        (4, "Arden", "Brae", day(2), -1, 3, 0, 0, 0, 1, 0),
    ]


def test_daily_csv_shuffles_fewer_bytes_than_global_sort(spark, series_dir, tmp_path):
    session = session_with_settings(
        spark, {"spark.sql.shuffle.partitions": str(N_DAYS)}
    )
    df = materialize(location_daily(cleaned_reports(session, series_dir)))
    sort_order = ["date", desc("confirmed"), *LOCATION_KEY]
    _, baseline_bytes = measure_shuffle_write(
        session, lambda: write_sorted_csv(df, sort_order, f"{tmp_path}/plain")
    )
    _, daily_bytes = measure_shuffle_write(
        session, lambda: write_daily_csv(df, sort_order, f"{tmp_path}/daily")
    )
    assert 0 < daily_bytes < 0.75 * baseline_bytes


def test_daily_file_names_preserve_sort_order(spark, tmp_path):
    dates = [None, dt.date(21, 3, 4), *map(day, range(-8, 3)), dt.date(9999, 12, 31)]
    rows = [(date, n, f' "a",\n{n}\\') for date in dates for n in reversed(range(40))]
    session = session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = literal_table(session, reversed(rows), "date date, n int, name string")
    actual_rows = to_sorted_rows(
        export_sorted(df, ["date", desc("n")], str(tmp_path), daily_files=True)
    )

    csv_rows = []
    for path in sorted(Path(current_output(spark, str(tmp_path))).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            for row in csv.DictReader(file):
                date = dt.date.fromisoformat(row["date"]) if row["date"] else None
                csv_rows.append((path.name, date, int(row["n"]), row["name"]))
    assert [row[1:] for row in csv_rows] == rows and len(
        {row[0] for row in csv_rows}
    ) > len(dates)
    assert actual_rows == [(position, *row) for position, row in enumerate(csv_rows, 1)]


def test_empty_daily_export_writes_header(spark, tmp_path):
    empty_df = literal_table(spark, [], "date date, n int")
    assert (
        export_sorted(empty_df, ["date", "n"], str(tmp_path), daily_files=True).count()
        == 0
    )
    files = Path(current_output(spark, str(tmp_path))).glob("*.csv")
    assert [file.read_text() for file in files] == ["date,n\n"]


def test_exact_medians_shuffle_fewer_rows_than_input(spark):
    df = spark.range(N_REPORTS, numPartitions=8).selectExpr(
        "id % 50 AS day",
        "bigint(100 * pow(1000, pmod(hash(id), 10000) / 10000)) AS total",
    )
    actual_rows = []
    n_shuffled, _ = measure_shuffle_write(
        spark,
        lambda: actual_rows.extend(
            to_sorted_rows(exact_min_median_max(df, ["day"], "total"))
        ),
    )
    assert 0 < n_shuffled < 0.75 * N_REPORTS
    agg_exprs = [agg_func("total") for agg_func in (count, F.min, F.max, median)]
    assert actual_rows == to_sorted_rows(df.groupBy("day").agg(*agg_exprs))


def test_curve_alignment_shuffles_only_required_columns(spark, series_dir):
    totals_df = materialize(location_totals(cleaned_reports(spark, series_dir)))
    projected_df = totals_df.select(*LOCATION_DATE_KEY, "confirmed").repartition(
        *LOCATION_KEY
    )
    _, baseline_bytes = measure_shuffle_write(spark, projected_df.toArrow)
    stages = collect_stage_metrics(
        spark, lambda: curves_since_threshold(totals_df).toArrow()
    )
    assert 0 < max(stage.shuffleWriteBytes() for stage in stages) <= baseline_bytes


def test_curves_sum_duplicates_and_keep_later_rows_with_missing_counts(
    spark, faulty_dir
):
    assert to_sorted_rows(curves_since_100_cases(spark, faulty_dir)) == [
        ("Arden", 0, 2, 120, 185.0, 250),
        ("Arden", 2, 2, -1, -0.5, 0),
    ]


def test_curation_deduplicates_without_extra_shuffle(spark, series_dir):
    n_shuffled, _ = measure_shuffle_write(
        spark, lambda: curated_case_table(spark, series_dir)
    )
    assert N_REPORTS <= n_shuffled < 1.1 * N_REPORTS


def test_curation_counts_duplicates_and_forward_fills_missing_values(spark, faulty_dir):
    assert to_sorted_rows(curated_case_table(spark, faulty_dir)) == [
        ("Arden", "", day(0), 2, 200, 2, 1, False, 197, 0),
        ("Arden", "", day(2), 1, 200, 2, 1, True, 197, 0),
        ("Arden", "Brae", day(0), 2, 60, 1, 0, False, 59, 0),
        ("Arden", "Brae", day(2), 1, 60, 3, 0, True, 57, 0),
    ]


def test_curation_preaggregates_hot_location_across_spelling_variants(spark, tmp_path):
    # Synthetic data: none of the six spelling variants has enough rows to be a hot key on its own.
    reports = [
        (
            "Brae" + " " * n_spaces,
            "Arden",
            None,
            None,
            str(day(n % 2)),
            n + n_spaces,
            -1,
            None,
        )
        for n_spaces in range(6)
        for n in range(4000)
    ]
    reports += [("Cove", "Arden", None, None, str(day(0)), n, 0, 0.0) for n in (5, 3)]
    data_dir = write_data_folder(tmp_path, {"case_reports": reports})
    results = []
    n_shuffled, _ = measure_shuffle_write(
        spark, lambda: results.append(curated_case_table(spark, data_dir))
    )
    assert 0 < n_shuffled < 100
    assert to_sorted_rows(results[0]) == [
        ("Arden", "Brae", day(0), 12_000, 4003, None, None, False, None, 0),
        ("Arden", "Brae", day(1), 12_000, 4004, None, None, False, None, 1),
        ("Arden", "Cove", day(0), 2, 5, 0, 0, False, 5, 0),
    ]
