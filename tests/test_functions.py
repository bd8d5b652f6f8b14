"""Tests comparing column expressions with plain Python on hand-picked and exhaustive inputs."""

import datetime as dt
import itertools
import json
import math
from collections.abc import Callable, Sequence

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, struct, transform

from casetrends.functions.counts import clamp_negative, parse_count, truncate_count
from casetrends.functions.csv_text import csv_field, split_csv_line
from casetrends.functions.dates import (
    hour_start,
    parse_report_date,
    week_column,
    week_start,
)
from casetrends.functions.json_text import json_integer, json_string, parse_json_records
from casetrends.functions.ratios import per_100, per_million, rate_per_100
from casetrends.functions.vectors import middle_of
from casetrends.sources.tables import literal_table


@pytest.fixture(scope="module")
def evaluate(spark) -> Callable[..., list]:
    """Provide a helper that evaluates a column expression over input columns of one data type."""

    def evaluate_expr(
        expr_fn: Callable[..., Column], data_type: str, *columns: Sequence
    ) -> list:
        column_names = [f"argument_{index}" for index in range(len(columns))]
        schema = ", ".join(f"{name} {data_type}" for name in column_names)
        df = literal_table(spark, zip(*columns, strict=True), schema)
        return df.select(expr_fn(*map(col, column_names))).toArrow()[0].to_pylist()

    return evaluate_expr


def test_parse_report_date_handles_supported_formats(evaluate):
    def try_make_date(year: int, month: int, day: int) -> dt.date | None:
        try:
            return dt.date(year, month, day)
        except ValueError:
            return None

    cases = {}
    for year, month, day in itertools.product(
        [2000, 2020, 2021, 2099], range(14), range(33)
    ):
        date_strings = [
            f"{month}/{day}/{year % 100:02}",
            f"  {month:02}/{day:02}/{year} ",
            f"{year}-{month:02}-{day:02}",
        ]
        cases |= dict.fromkeys(date_strings, try_make_date(year, month, day))
    assert evaluate(parse_report_date, "string", list(cases)) == list(cases.values())


def test_parse_report_date_returns_null_for_invalid_input(evaluate):
    inputs = [
        None,
        "",
        " ",
        "43890",
        "3/7",
        "2020",
        "2020-02",
        "2020-2-9",
        "2020-02-09T00:00",
    ]
    inputs += [
        "2/9/0",
        "2/9/020",
        "2/9/20201",
        "002/9/20",
        "2/ 9/20",
        "+2/9/20",
        "2/9/20/1",
    ]
    inputs += ["2/9/20\n", "\t2/9/20", "1/1/0000", "\N{ARABIC-INDIC DIGIT TWO}/9/20"]
    assert evaluate(parse_report_date, "string", inputs) == [None] * len(inputs)


def test_week_column_and_week_start_over_eight_years(evaluate):
    days = [dt.date(2017, 1, 1) + dt.timedelta(days=n) for n in range(8 * 366)]
    week_indices, week_index = [], 0
    for day in days:
        week_index = (
            0 if (day.month, day.day) == (1, 1) else week_index + (day.weekday() == 0)
        )
        week_indices.append(week_index)
    assert evaluate(week_column, "date", days) == week_indices
    assert evaluate(week_start, "date", days) == [
        day - dt.timedelta(day.weekday()) for day in days
    ]


def test_hour_start_ignores_session_time_zone(evaluate):
    dst_gap_start = dt.datetime(2020, 10, 4, 2)
    timestamps = [dst_gap_start + dt.timedelta(minutes=n) for n in (0, 59.99)]
    assert evaluate(hour_start, "timestamp_ntz", timestamps) == [dst_gap_start] * 2


def test_float_counts_are_truncated_or_null(evaluate):
    cases = {
        2.9: 2,
        -2.9: -2,
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.inf: None,
        math.nan: None,
    }
    assert evaluate(truncate_count, "double", list(cases)) == list(cases.values())


def test_parse_count_handles_valid_and_invalid_strings(evaluate):
    cases = {"12": 12, "12.9": 12, "-0.5": 0, "007": 7, "9" * 18: 10**18 - 1}
    cases |= dict.fromkeys(
        [None, "", "n/a", "1,204", " 1", "+1", "1.", ".5", "1e3", "1" * 19]
    )
    assert evaluate(parse_count, "string", list(cases)) == list(cases.values())


def test_clamp_negative_preserves_null(evaluate):
    assert evaluate(clamp_negative, "bigint", [-1, 0, 1, None]) == [0, 0, 1, None]


def test_percentages_match_numpy_exactly(evaluate):
    numerators, denominators = (
        grid.ravel() for grid in np.meshgrid(np.arange(-20, 60), np.arange(1, 801))
    )
    actual = evaluate(per_100, "bigint", numerators.tolist(), denominators.tolist())
    assert actual == np.round(numerators / denominators * 100, 2).tolist()


def test_zero_denominators(evaluate):
    arguments = [0, 3, -3, 10], [0, 0, 0, 64]
    assert evaluate(per_100, "bigint", *arguments) == [None, math.inf, -math.inf, 15.62]
    assert evaluate(rate_per_100, "bigint", *arguments) == [
        0,
        math.inf,
        -math.inf,
        15.62,
    ]


def test_per_million_rounds_half_to_even(evaluate):
    actual = evaluate(
        per_million, "bigint", [5, 7, 1, 0], [2_000_000, 2_000_000, None, 0]
    )
    assert actual == [2, 4, None, None]


def test_middle_of_returns_median(evaluate):
    triples = list(itertools.product(range(3), repeat=3))
    actual = evaluate(middle_of, "int", *zip(*triples, strict=True))
    assert actual == [sorted(triple)[1] for triple in triples]


def _reference_csv_split(line: str) -> list[str | None] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char != '"' and state != "closed":
            fields[-1] += char
            state = "bare"
        else:
            return None
    return None if state == "quoted" else [field or None for field in fields]


def _csv_values(line: Column) -> Column:
    fields = split_csv_line(line)
    return transform(fields, lambda _, index: csv_field(fields, index + 1))


def test_csv_split_matches_reference_on_all_short_lines(evaluate):
    lines = [
        "".join(chars)
        for n in range(9)
        for chars in itertools.product('\\",', repeat=n)
    ]
    assert evaluate(_csv_values, "string", lines) == [
        _reference_csv_split(line) for line in lines
    ]


def test_csv_split_matches_reference_on_very_long_lines(evaluate):
    lines = ['"a""b",' * 300 + "c", '"' + 'a""' * 50_000 + '"', '"' + "a," * 50_000]
    assert evaluate(_csv_values, "string", lines) == [
        _reference_csv_split(line) for line in lines
    ]


_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e9, 1e9) | st.text(),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(), children, max_size=2),
    max_leaves=3,
)
_JSON_RECORDS = st.lists(
    st.dictionaries(st.sampled_from(["Value", "value"]), _JSON_VALUES)
)


@settings(max_examples=15, deadline=None, database=None)
@given(_JSON_RECORDS)
def test_parses_valid_json_and_returns_null_for_malformed_json(evaluate, records):
    def parse_values(text: Column) -> Column:
        return transform(
            parse_json_records(text, ["Value"]),
            lambda record: struct(
                json_string(record.Value).alias("text"),
                json_integer(record.Value).alias("number"),
            ),
        )

    def build_expected(value: object) -> dict:
        is_int64 = type(value) is int and -(2**63) <= value < 2**63
        is_string = isinstance(value, str)
        return {
            "text": value if is_string else None,
            "number": value if is_int64 else None,
        }

    text = json.dumps(records)
    # Deliberately corrupt the JSON by truncating it or appending trailing characters.
    malformed = [text[:end] for end in range(len(text))] + [
        text + suffix for suffix in ("]", ",", "}")
    ]
    valid_result, *malformed_results = evaluate(
        parse_values, "string", [text, *malformed]
    )
    assert valid_result == [build_expected(record.get("Value")) for record in records]
    assert malformed_results == [None] * len(malformed)
