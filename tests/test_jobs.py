"""Tests for batch job outputs, failure recovery, idempotency and independence from batching."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from casetrends.jobs import corrections
from casetrends.jobs.analysis import AnalysisInputs, run_analysis
from casetrends.jobs.curation import publish_curated
from casetrends.jobs.exports import export_heatmap, export_sorted, export_world_totals
from casetrends.plans import deliveries
from casetrends.plans.countries import country_daily
from casetrends.plans.deliveries import full_analysis_run
from casetrends.plans.inputs import cleaned_reports, counted_reports
from casetrends.schema import LOCATION_KEY, TABLE_SCHEMAS, TYPED_SCHEMA
from casetrends.sources.commits import current_output
from casetrends.sources.tables import literal_table, read_table, table_path
from tests.support import (
    assert_same_table,
    day,
    expected,
    to_sorted_rows,
    fail_before_commit,
    read_table_rows,
    write_data_folder,
)

DATASETS_BY_CONTROL = {
    "confirmed": (
        "clean_cases ship_latest country_daily day_wise country_wise epidemic_comparison "
        "deaths_vs_confirmed"
    ),
    "case_count": "cases_over_time latest_composition",
    "value": "country_stacked country_series province_treemap",
    "new_cases": "new_case_bubbles new_case_facets calendar_new_cases",
    "new_countries": "calendar_new_countries",
    "active": "active_heatmap",
    "days": "span_gantt",
    "rank": "country_leaderboards",
    None: "daily_panels epidemic_facets",
}


def _make_analysis_inputs(data_dir: str) -> AnalysisInputs:
    tables = [
        "case_files",
        "country_population",
        "population_overrides",
        "past_epidemics",
    ]
    return AnalysisInputs(*(table_path(data_dir, name) for name in tables))


def _copy_with_reports_from_files(data_dir: str, output_dir: Path) -> str:
    """Copy a data directory, replacing its case reports with the accepted case file rows."""
    tables = {name: read_table_rows(data_dir, name) for name in TABLE_SCHEMAS}
    accepted_rows = to_sorted_rows(expected("case_files_ingest", data_dir))
    tables["case_reports"] = [
        (province, country, None, None, date and str(date), *counts)
        for _, _, province, country, date, *counts in accepted_rows
    ]
    return write_data_folder(output_dir, tables)


def test_analysis_rerun_replaces_output_only_on_commit(
    spark, odd_dir, small_dir, tmp_path
):
    output_dir = str(tmp_path)
    first_manifest_df = run_analysis(spark, _make_analysis_inputs(odd_dir), output_dir)
    with fail_before_commit():
        run_analysis(spark, _make_analysis_inputs(small_dir), output_dir)
    assert_same_table(
        spark.read.parquet(f"{current_output(spark, output_dir)}/manifest"),
        first_manifest_df,
    )

    run_analysis(spark, _make_analysis_inputs(small_dir), output_dir)
    manifest_df = spark.read.parquet(f"{current_output(spark, output_dir)}/manifest")
    assert_same_table(manifest_df, full_analysis_run(spark, small_dir))


def test_world_totals_rerun_replaces_both_json_outputs(
    spark, odd_dir, small_dir, tmp_path
):
    for data_dir in (small_dir, odd_dir):
        export_world_totals(spark, table_path(data_dir, "case_files"), str(tmp_path))

    def read_records(chart: str) -> list[dict]:
        files = Path(current_output(spark, str(tmp_path)), chart).glob("*.json")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    actual_rows = [
        ("area", row["Date"], row["Case"], row["Count"]) for row in read_records("area")
    ]
    for measure in ("Confirmed", "Deaths"):
        actual_rows += [
            ("bar", row["Date"], measure, row[measure]) for row in read_records("bar")
        ]
    expected_rows = to_sorted_rows(expected("world_totals_json_export", odd_dir))
    assert sorted(actual_rows) == [
        (chart, str(date), *rest) for chart, date, *rest in expected_rows
    ]


def test_wide_heatmap_has_one_column_per_date(spark, odd_dir, tmp_path):
    long_df = export_heatmap(country_daily(spark, odd_dir), str(tmp_path))
    wide_df = spark.read.parquet(f"{current_output(spark, str(tmp_path))}/wide")
    unpivoted_rows = [
        (country, date, active)
        for country, *values in to_sorted_rows(wide_df)
        for date, active in zip(wide_df.columns[1:], values, strict=True)
    ]
    assert unpivoted_rows == [
        (country, str(date), active)
        for country, date, active in to_sorted_rows(long_df)
    ]


@pytest.fixture
def store(spark, odd_dir, tmp_path) -> str:
    """Return a directory containing the initial case and country tables, before any updates."""
    corrections.init_case_table(cleaned_reports(spark, odd_dir), str(tmp_path))
    corrections.init_country_table(cleaned_reports(spark, odd_dir), str(tmp_path))
    return str(tmp_path)


def _assert_up_to_date(spark, store: str, data_dir: str) -> None:
    cases_df = corrections.case_table(spark, store).read().drop("issued_at")
    assert_same_table(cases_df, expected("case_table_upsert", data_dir))
    countries_df = corrections.country_table(spark, store).read()
    assert_same_table(
        countries_df, expected("country_daily_refresh", data_dir).drop_columns("change")
    )


def test_updates_are_order_independent_and_idempotent(spark, odd_dir, store):
    updates_df = read_table(spark, odd_dir, "case_updates")
    for batch_filter in (
        "day(issued_at) > 21",
        "update_id % 2 = 0",
        "day(issued_at) <= 21",
    ):
        corrections.apply_feed(updates_df.where(batch_filter), store)
    _assert_up_to_date(spark, store, odd_dir)

    replay_df = corrections.apply_feed(updates_df, store)
    assert to_sorted_rows(replay_df.select("change").distinct()) == [("unchanged",)]
    _assert_up_to_date(spark, store, odd_dir)


@pytest.mark.parametrize("completed_commits", [0, 1, 2])
def test_failed_merge_can_be_retried(spark, odd_dir, store, completed_commits):
    updates_df = read_table(spark, odd_dir, "case_updates")
    with fail_before_commit(after=completed_commits):
        corrections.apply_feed(updates_df, store)
    corrections.apply_feed(updates_df, store)
    _assert_up_to_date(spark, store, odd_dir)


def test_each_update_is_accepted_or_rejected_exactly_once(spark, odd_dir, store):
    updates_df = read_table(spark, odd_dir, "case_updates")
    for _ in range(2):
        corrections.merge_updates(updates_df, store)

    rejected_df = corrections.rejected_updates_table(spark, store).read()
    assert {row.reason for row in rejected_df.collect()} == {
        "no_country",
        "ship",
        "undated",
    }
    accepted_ids = to_sorted_rows(
        expected("report_version_history", odd_dir).select(["update_id"])
    )
    input_ids = to_sorted_rows(updates_df.select("update_id").distinct())
    assert (
        sorted(accepted_ids + to_sorted_rows(rejected_df.select("update_id")))
        == input_ids
    )


def test_merge_writes_one_row_per_update(spark, medium_dir, tmp_path):
    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    corrections.init_case_table(cleaned_reports(spark, medium_dir), str(tmp_path))
    initial_df = corrections.case_table(spark, str(tmp_path)).read()
    n_initial = count_rows_on_disk()
    updates_df = initial_df.selectExpr(
        "xxhash64(country, province, date) AS update_id",
        "timestamp_ntz '2020-06-01' AS issued_at",
        *reversed(LOCATION_KEY),
        "string(date) AS report_date",
        "confirmed + 1 AS confirmed",
        "deaths",
        "double(recovered) AS recovered",
    ).where("update_id % 100 = 0")
    assert (
        updates_df.selectExpr("count(DISTINCT weekofyear(report_date))").first()[0] > 15
    )

    merged_df = corrections.merge_updates(updates_df, str(tmp_path))
    assert merged_df.selectExpr("count(*)", "count(update_id)").first() == (
        n_initial,
        updates_df.count(),
    )
    assert count_rows_on_disk() - n_initial == updates_df.count()


def test_case_files_location_report_matches_component_reports(
    spark, data_dir, tmp_path
):
    reports_dir = _copy_with_reports_from_files(data_dir, tmp_path)

    def group_by_location(name: str):
        report_pdf = expected(name, reports_dir).to_pandas()
        return report_pdf.sort_values(list(report_pdf.columns[:3])).groupby(
            list(LOCATION_KEY)
        )

    daily = group_by_location("location_daily")
    growth = group_by_location("growth_rate_fit")["growth_rate"]
    columns = [
        daily.size(),
        daily["new_cases"].sum(),
        *(daily[name].last() for name in ("date", "confirmed", "deaths")),
        *(
            group_by_location(name).size()
            for name in ("repeated_report_keys", "downward_revisions")
        ),
        group_by_location("reporting_gaps")["days"].sum(),
    ]
    rates = {key: pytest.approx(rate, abs=1e-9) for key, rate in growth.first().items()}
    assert to_sorted_rows(deliveries.case_files_location_report(spark, data_dir)) == [
        (*key, *(column.get(key, 0) for column in columns), rates.get(key))
        for key in sorted(daily.groups)
    ]


def test_chart_payloads_are_empty_arrays_without_dated_rows(spark, empty_dir):
    actual_rows = to_sorted_rows(deliveries.chart_payload_handoff(spark, empty_dir))
    assert actual_rows == [
        (chart, "'[]'", 0, None, None, 0) for chart in ("area", "bar")
    ]


def test_sorted_export_contains_all_series_in_order(spark, data_dir):
    actual_table = (
        deliveries.sorted_report_export(spark, data_dir).toArrow().sort_by("position")
    )
    sort_order = dict.fromkeys(["date", "confirmed", *LOCATION_KEY], "ascending")
    sort_order["confirmed"] = "descending"
    expected_table = expected("location_daily", data_dir).sort_by(
        list(sort_order.items())
    )
    assert (
        actual_table.drop_columns(["position", "file_name"]).to_pylist()
        == expected_table.to_pylist()
    )
    assert actual_table["position"].to_pylist() == list(
        range(1, len(expected_table) + 1)
    )


def test_sorted_export_round_trips_special_characters_as_standard_csv(spark, tmp_path):
    texts = [
        "",
        " a ",
        'say "b"',
        '""',
        "c,d",
        "e\\",
        "f\ng",
        "h\r\ni",
        "j\r",
        "#k",
        "é😀",
        "\0",
    ]
    rows = sorted((text, number) for text in texts for number in range(30))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = literal_table(session, reversed(rows), "name string, n int")
    actual_rows = to_sorted_rows(export_sorted(df, ["name", "n"], str(tmp_path)))

    csv_rows = []
    for path in sorted(Path(current_output(spark, str(tmp_path))).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows += [
                (path.name, row["name"], int(row["n"])) for row in csv.DictReader(file)
            ]
    assert [row[1:] for row in csv_rows] == rows and len(
        {row[0] for row in csv_rows}
    ) > 1
    assert actual_rows == [(position, *row) for position, row in enumerate(csv_rows, 1)]


def test_curation_normalizes_names_deduplicates_and_forward_fills(spark, tmp_path):
    reports = [
        ("Élan", "Arden", day(0), None, 0, None),
        ("Élan", "Arden", day(1), 10, 1, None),
        (" E\u0301LAN", "arden", day(1), 8, 2, -1),
        ("Élan", "Arden", day(5), -1, 2, 3),
        ("Élan", "Arden", day(6), 15, 9, 7),
        ("Élan", "Arden", day(7), 12, 9, 1),
        ("Élan", "Arden", None, 1, 1, 1),
        ("Élan", None, day(1), 1, 1, 1),
        ("Grand Princess", "Arden", day(1), 1, 1, 1),
    ]
    curated_df = publish_curated(
        literal_table(spark, reports, TYPED_SCHEMA), str(tmp_path)
    )
    assert to_sorted_rows(curated_df) == [
        ("Arden", "Élan", day(0), 1, None, 0, None, False, None, 0),
        ("Arden", "Élan", day(1), 2, 10, 2, None, False, None, 0),
        ("Arden", "Élan", day(5), 1, 10, 2, 3, True, 5, 0),
        ("Arden", "Élan", day(6), 1, 15, 9, 7, False, -1, 5),
        ("Arden", "Élan", day(7), 1, 12, 9, 1, False, 2, 0),
    ]
    output_dir = current_output(spark, str(tmp_path))
    spellings = to_sorted_rows(spark.read.parquet(f"{output_dir}/spellings"))
    assert spellings == [("arden", " E\u0301LAN", 1, "Arden", "Élan", 6)]
    rejection_reasons = to_sorted_rows(
        spark.read.parquet(f"{output_dir}/set_aside").select("reason")
    )
    assert rejection_reasons == [("no_country",), ("ship",), ("undated",)]


def test_curation_row_counts_reconcile_with_input(spark, data_dir, tmp_path):
    reports_df = counted_reports(spark, data_dir)
    n_accepted = (
        publish_curated(reports_df, str(tmp_path)).groupBy().sum("n_rows").first()[0]
        or 0
    )
    rejected_df = spark.read.parquet(
        f"{current_output(spark, str(tmp_path))}/set_aside"
    )
    assert n_accepted + rejected_df.count() == reports_df.count()
