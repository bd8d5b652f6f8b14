"""Tests comparing sketch estimates with exact values and name audits with brute-force results."""

import datetime as dt
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from casetrends.plans import locations, quality
from casetrends.plans.inputs import country_sums
from casetrends.reports.population_audit import population_name_suggestions
from casetrends.reports.trends import (
    approx_affected_locations,
    approx_new_case_quantiles,
)
from casetrends.sources.tables import read_table
from tests.support import assert_same_table, expected, to_sorted_rows, read_table_rows


def test_affected_locations_per_period(spark, data_dir):
    locations_by_period = defaultdict(set)
    for province, country, date, confirmed, *_ in to_sorted_rows(
        expected("clean_cases", data_dir)
    ):
        if date is not None and country is not None and confirmed != 0:
            week_start = date - dt.timedelta(date.weekday())
            for period in [
                ("day", date),
                ("week", week_start),
                ("month", date.replace(day=1)),
            ]:
                locations_by_period[period].add((country, province))

    actual = to_sorted_rows(locations.approx_affected_locations(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(locations_by_period)
    for grain, period_start, estimate in actual:
        assert estimate == pytest.approx(
            len(locations_by_period[grain, period_start]), rel=0.05, abs=2
        )


def test_new_case_percentiles_per_date(spark, data_dir):
    values_by_date = defaultdict(list)
    for date, value in to_sorted_rows(
        expected("location_daily", data_dir).select(["date", "new_cases"])
    ):
        values_by_date[date].append(value)

    actual = to_sorted_rows(locations.approx_new_case_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (date, percentile, len(values))
        for date, values in values_by_date.items()
        for percentile in (50, 90, 99)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for date, percentile, n, value in actual:
        ranks = range(
            bisect_left(values_by_date[date], value) + 1,
            bisect_right(values_by_date[date], value) + 1,
        )
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 1 + n / 200


def test_sketch_accuracy_at_high_cardinality(spark):
    n = 400_000
    df = spark.range(n).selectExpr(
        "'Arden' AS country",
        "string(id) AS province",
        "DATE '2020-06-01' AS date",
        "1 AS confirmed",
        f"id * 7919 % {n} AS new_cases",
    )
    for _, _, estimate in to_sorted_rows(approx_affected_locations(df)):
        assert estimate == pytest.approx(n, rel=0.05)
    for _, percentile, _, value in to_sorted_rows(approx_new_case_quantiles(df)):
        assert value == pytest.approx(n * percentile / 100, abs=n / 200)


def _edit_distance(left: str, right: str) -> int:
    left, right = (name.strip(" ").encode().lower().decode() for name in (left, right))
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def test_name_suggestions_match_brute_force_edit_distance(spark, data_dir):
    populations = {
        row[0]: row[1] for row in read_table_rows(data_dir, "country_population")
    }
    expected_rows = []
    for (country,) in to_sorted_rows(expected("distinct_countries", data_dir)):
        if country not in populations:
            nearest = sorted(
                (_edit_distance(country, name), name) for name in populations
            )[:3]
            expected_rows += [
                (country, rank, name, distance, populations[name])
                for rank, (distance, name) in enumerate(nearest, 1)
            ]
    assert (
        to_sorted_rows(quality.population_name_suggestions(spark, data_dir))
        == expected_rows
    )


def test_name_suggestions_are_independent_of_page_size(spark, medium_dir):
    inputs = country_sums(spark, medium_dir), read_table(
        spark, medium_dir, "country_population"
    )
    assert_same_table(
        population_name_suggestions(*inputs, names_per_page=2),
        population_name_suggestions(*inputs),
    )


def test_name_variants_match_reference_normalisation(spark, data_dir):
    rows = to_sorted_rows(
        expected("clean_cases", data_dir).select(["country", "province"])
    )
    spellings = defaultdict(list)
    for names, n_rows in Counter(
        row for row in rows if row[0] is not None
    ).most_common():
        normalised_key = tuple(
            unicodedata.normalize("NFKC", name).casefold().strip(" ") for name in names
        )
        spellings[normalised_key].append((*names, n_rows))

    expected_rows = [
        (*variant, *canonical)
        for canonical, *variants in spellings.values()
        for variant in variants
    ]
    assert to_sorted_rows(quality.location_name_variants(spark, data_dir)) == sorted(
        expected_rows
    )
