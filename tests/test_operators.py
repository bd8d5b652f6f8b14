"""Test generic operators against brute-force results, with settings that force rare code paths."""

import datetime as dt
import itertools
import random
import statistics
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from casetrends.operators.batches import rebatch_by_series
from casetrends.operators.cleaning import CleaningRules, clean
from casetrends.operators.clustering import cluster_points
from casetrends.operators.dating import parse_dates, with_date
from casetrends.operators.grid import label_areas
from casetrends.operators.least_squares import fit_linear
from casetrends.operators.medians import exact_min_median_max
from casetrends.operators.neighbours import nearest_neighbours
from casetrends.operators.ordering import scan_in_order
from casetrends.operators.snapshots import snapshot
from casetrends.plans.inputs import cleaned_reports
from casetrends.schema import TYPED_SCHEMA
from casetrends.sources.tables import literal_table
from tests.support import assert_same_table, to_sorted_rows, session_with_settings


def test_clean_applies_custom_rules(spark):
    typed_rows = [
        ("Ferry One", "A", None, 3, 1, 1),
        ("Grand Princess", "Old", None, 3, None, 1),
    ]
    rules = CleaningRules(("Ferry",), (), {"Old": "New"})
    cleaned_df = clean(literal_table(spark, typed_rows, TYPED_SCHEMA), rules)
    assert to_sorted_rows(cleaned_df) == [("Grand Princess", "New", None, 3, 0, 1, 0)]


def test_date_lookup_matches_date_parsing(spark):
    dates = [dt.date(2018, 12, 1) + dt.timedelta(days=n) for n in range(3800)]
    rows = [(None,), ("2/30/20",)]
    for day in dates:
        month_day = f"{day.month}/{day.day}"
        rows += [
            (f"{month_day}/{day:%y}",),
            (f"{month_day}/{day:%Y}",),
            (f"{day:%m/%d/%y}",),
            (str(day),),
        ]
    df = literal_table(spark, rows, "text string").withColumn(
        "report_date", col("text")
    )
    assert_same_table(with_date(df), parse_dates(df))


def test_snapshot_handles_minimum_date(spark):
    df = literal_table(spark, [("0001-01-02",), ("1/1/0001",)], "report_date string")
    assert snapshot(df, range(8)).rows.count() == 2
    assert snapshot(parse_dates(df), range(8)).rows.count() == 2


@pytest.mark.parametrize("groups", [[], ["name"]])
def test_ordered_scan_propagates_state_across_partitions(spark, groups):
    session = session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rng = random.Random(1)
    names = rng.choices(["hot", None, "a", "b", "z"], [60, 25, 5, 1, 9], k=500)
    rows = [
        (name, step, rng.randrange(-5, 9), rng.choice([None, "x", "y"]))
        for step, name in enumerate(names)
    ]
    actual_df = scan_in_order(
        literal_table(
            session, rows, "name string, step int, amount bigint, note string"
        ),
        groups,
        [desc("step")],
        running={"total": "amount"},
        previous={"before": "note"},
        following={"after": "note"},
    )

    rows_by_group = defaultdict(list)
    for row in reversed(rows):
        rows_by_group[row[0] if groups else "all"].append(row)
    expected_rows = []
    for group in rows_by_group.values():
        notes = [None, *(row[3] for row in group), None]
        running_totals = itertools.accumulate(row[2] for row in group)
        for index, (row, total) in enumerate(zip(group, running_totals, strict=True)):
            expected_rows.append(
                (*row, index + 1, total, notes[index], notes[index + 2])
            )
    assert sorted(to_sorted_rows(actual_df), key=lambda row: row[1]) == sorted(
        expected_rows, key=lambda row: row[1]
    )


def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = [[7], [1, 10**15], [0] * 50 + [1] * 50, [-(2**63), 0, 2**63 - 1], [-3, -2]]
    groups += [
        [centre + rng.randrange(-spread, spread) for _ in range(size)]
        for centre, spread, size in itertools.product(
            [0, 10**6], [2, 500, 10**9], [40, 41]
        )
    ]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    actual_df = exact_min_median_max(
        literal_table(spark, rows, "number int, x bigint"), ["number"], "x"
    )
    assert to_sorted_rows(actual_df) == [
        (group_id, len(values), min(values), max(values), statistics.median(values))
        for group_id, values in enumerate(groups)
    ]


def _flood_fill(cells: set[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    origin_by_cell = {}
    for origin in sorted(cells):
        stack = [origin]
        while stack:
            y, x = cell = stack.pop()
            if cell in cells and cell not in origin_by_cell:
                origin_by_cell[cell] = origin
                stack += itertools.product((y - 1, y, y + 1), (x - 1, x, x + 1))
    return sorted((*cell, *origin) for cell, origin in origin_by_cell.items())


_GRID = list(itertools.product(range(-15, 16), repeat=2))
_CELL_PATTERNS = {
    "scattered": set(random.Random(3).sample(_GRID, 380)),
    "winding": {(y, x) for y, x in _GRID if y % 2 or x == (15 if y % 4 else -15)},
    "opposite edges": {(y, x) for y, x in _GRID if abs(x) == 15},
}


@pytest.mark.parametrize("pattern", _CELL_PATTERNS)
def test_label_areas_finds_connected_components_across_tiles(spark, pattern):
    cells_df = literal_table(spark, _CELL_PATTERNS[pattern], "cell_y int, cell_x int")
    actual_df = label_areas(cells_df, radius=15, first_tile=4, growth=3)
    assert to_sorted_rows(actual_df) == _flood_fill(_CELL_PATTERNS[pattern])


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from("abcde")), st.integers(1, 6))
def test_rebatch_keeps_each_series_in_one_arrow_batch(names, batch_size):
    table = pa.table({"name": pa.array(sorted(names), pa.string())})
    actual_series = [
        batch.rows["name"][start : start + length].to_pylist()
        for batch in rebatch_by_series(table.to_batches(batch_size), ["name"])
        for start, length in zip(batch.starts, batch.lengths, strict=True)
    ]
    assert actual_series == [
        list(series) for _, series in itertools.groupby(sorted(names))
    ]


def test_linear_fit_recovers_coefficients(spark):
    df = spark.range(200).selectExpr(
        "id % 7 AS a", "id % 11 AS b", "3 + 2 * a - b AS y"
    )
    prediction = fit_linear(df, ["1", "a", "b"], "y", ridge=0)
    assert df.agg(F.max(F.abs(prediction - col("y")))).first()[0] < 1e-9


def test_linear_fit_on_empty_input_predicts_zero(spark):
    df = spark.range(3)
    assert (
        to_sorted_rows(df.select(fit_linear(df.limit(0), ["id"], "id"))) == [(0.0,)] * 3
    )


def _make_points(spark, vectors: np.ndarray):
    return literal_table(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )


_SPREAD = np.random.default_rng(4).random((600, 6))
_POINT_SETS = {
    "spread": _SPREAD,
    "a third are copies": np.vstack([_SPREAD, np.tile(_SPREAD[0], (300, 1))]),
    "a third are nearly copies": np.vstack(
        [_SPREAD, _SPREAD[0] + _SPREAD[:300] * 1e-9]
    ),
    "tight groups and lone outliers": np.vstack(
        [
            np.repeat(_SPREAD[:100], 6, axis=0) + _SPREAD * 1e-4,
            9 * np.eye(6),
            -9 * np.eye(6),
        ]
    ),
    "three distinct": np.repeat(_SPREAD[:3], [1, 2, 40], axis=0),
    "fewer than wanted": _SPREAD[:3],
    "one": _SPREAD[:1],
}


@pytest.mark.parametrize("name", _POINT_SETS)
def test_nearest_neighbours_approximate_brute_force_search(spark, name, monkeypatch):
    monkeypatch.setattr("casetrends.operators.neighbours._BLOCK_ROWS", 200)
    vectors = _POINT_SETS[name]
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    k = min(5, len(vectors) - 1)
    neighbours = to_sorted_rows(
        nearest_neighbours(_make_points(spark, vectors), 5, cell_size=60)
    )

    expected_ranks = itertools.product(range(len(vectors)), range(1, k + 1))
    assert [row[:2] for row in neighbours] == list(expected_ranks)
    assert len(
        {
            (point, neighbour)
            for point, _, neighbour, _ in neighbours
            if point != neighbour
        }
    ) == len(neighbours)
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], row[3]))
    assert [row[3] for row in neighbours] == pytest.approx(
        [distances[row[0], row[2]] for row in neighbours]
    )
    kth_distances = np.sort(distances)[:, k]
    assert sum(
        distances[row[0], row[2]] <= kth_distances[row[0]] for row in neighbours
    ) >= 0.95 * len(neighbours)


@pytest.mark.parametrize("name", _POINT_SETS)
def test_centroids_converge_to_cluster_means(spark, name):
    vectors = _POINT_SETS[name]
    assignments_df, centroids = cluster_points(
        _make_points(spark, vectors), "vector", 8
    )
    _, labels, distances = map(
        np.array, zip(*to_sorted_rows(assignments_df.drop("vector")), strict=True)
    )

    assert set(labels) == set(range(min(8, len(np.unique(vectors, axis=0)))))
    np.testing.assert_allclose(
        centroids, [vectors[labels == label].mean(0) for label in set(labels)]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - np.array(centroids), axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(vectors)), labels], atol=1e-12
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-12).mean() >= 0.99
