"""Check province reports, audits and updates against hand-computed synthetic year-end results."""

import datetime as dt
import json
from math import inf, log

import pytest

from casetrends.plans.catalog import named_queries
from tests.support import to_sorted_rows, write_data_folder

# Monday, Wednesday and Sunday of one week, then Monday and Tuesday of the next.
D1, D2, D3, D4, D5 = (
    dt.date(2020, 12, 28) + dt.timedelta(days) for days in (0, 2, 6, 7, 8)
)
T1, T2, T3 = (
    dt.datetime(2021, 1, 5) + dt.timedelta(seconds=offset) for offset in (-1, 0, 1800)
)

REPORTS = [
    (None, "Arden", D1, 100, 1, 0),
    (None, "Arden", D2, 200, 2, 10),
    (None, "Arden", D4, 400, 8, 0),
    ("North", "Arden", D1, 0, 0, 0),
    ("North", "Arden", D3, 150, 3, None),
    ("North", "Arden", "1/3/21", 150, 1, None),
    ("North", "Arden", D4, 400, 2, 100),
    ("North", "Arden", "2/30/21", 9, 9, 0),
    ("South", "Arden", D1, 101, 0, 0),
    ("South", "Arden", D2, 90, 5, 90),
    ("Hub", "Mainland China", D2, 50, 0, 0),
    ("Hub", "China", D3, 50, 0, 0),
    ("Hub", "China", D4, 50, 0, 0),
    (None, "belmar", D1, 20, 0, 0),
    (None, "belmar", D4, 10, -1, 0),
    ("Grand Princess", "Arden", D4, 7, 1, 0),
    ("Adrift", None, D4, 5, 0, 0),
]
UPDATES = [
    (1, T3, None, "Arden", D1, 90, 1, 0),
    (2, T1, None, "Arden", D1, 120, 1, 0),
    (3, T2, "Hub", "Mainland China", D5, 70, 0, None),
    *[(4, T2, "Hub", "China", D5, 60, 1, 9)] * 2,
    (5, T2, "Grand Princess", "Arden", D5, 1, 1, 1),
    (6, T2, "North", "Arden", "soon", 1, 1, 1),
    (7, T2, "Adrift", None, D5, 1, 1, 1),
    (8, T1, None, "Arden", D4, 400, 8, 0),
]
# Expected sorted rows, keyed by query name with an optional SQL filter after a colon.
EXPECTED = {
    "location_wise": [
        ("Arden", "", 400, 8, 0, 392, 200, 2.0, 0.0, inf, 100, 300, 300.0),
        ("Arden", "North", 400, 2, 100, 298, 100, 0.5, 25.0, 2.0, 0, 400, inf),
        ("belmar", "", 10, -1, 0, 11, 0, -10.0, 0.0, -inf, 20, -10, -50.0),
    ],
    "location_span": [
        ("Arden", "", D1, D5, 8, D4, 200),
        ("Arden", "North", D3, D5, 2, D3, 300),
        ("Arden", "South", D1, None, None, None, 0),
        ("China", "Hub", D2, None, None, None, 0),
        ("belmar", "", D1, None, None, None, 0),
    ],
    "top_provinces_per_country": [
        ("Arden", 1, "North", 400, 400),
        ("Arden", 2, "", 400, 300),
        ("belmar", 1, "", 10, -10),
    ],
    "hierarchy_weekly_rollup: country IS NULL OR country = 'Arden'": [
        (D1, "country", "Arden", None, 400, 10, 3),
        (D1, "province", "Arden", "", 100, 1, 1),
        (D1, "province", "Arden", "North", 300, 4, 1),
        (D1, "province", "Arden", "South", 0, 5, 1),
        (D1, "world", None, None, 400, 10, 5),
        (D4, "country", "Arden", None, 300, 4, 2),
        (D4, "province", "Arden", "", 200, 6, 1),
        (D4, "province", "Arden", "North", 100, -2, 1),
        (D4, "world", None, None, 300, 3, 4),
    ],
    "last_known_country_totals": [
        ("Arden", 3, 1, 890, 15, 90, D2),
        ("China", 1, 0, 50, 0, 0, D4),
        ("belmar", 1, 0, 10, -1, 0, D4),
    ],
    "rolling_week_average: province = ''": [
        ("Arden", "", D1, 1, 0, 0),
        ("Arden", "", D2, 2, 100 / 7, 1 / 7),
        ("Arden", "", D4, 2, 300 / 7, 1),
        ("belmar", "", D1, 1, 0, 0),
        ("belmar", "", D4, 1, 0, -1 / 7),
    ],
    "curves_since_100_cases": [
        ("Arden", 0, 3, 101, 200, 300),
        ("Arden", 1, 1, 400, 400, 400),
        ("Arden", 2, 1, 90, 90, 90),
        ("Arden", 5, 1, 400, 400, 400),
    ],
    "growth_rate_fit": [
        pytest.approx(("Arden", "", 3, 7 / 26 * log(2), 49 / 52, 200 * 2 ** (77 / 26))),
        pytest.approx(("China", "Hub", 3, 0, None, 50)),
    ],
    "severity_by_median_age": [(30, 1, 2_000_000, 800, 10, 1.25, 400.0)],
    "country_wise_history": [
        ("Arden", D4, 800, 10, 1.25, 400.0, 201, 599, 298.01),
        ("belmar", D4, 10, -1, -10.0, None, 20, -10, -50.0),
    ],
    "leaderboard_history: year(date) = 2021": [
        (D3, 1, "Arden", 300, None),
        (D3, 2, "China", 50, None),
        (D4, 1, "Arden", 800, 1),
        (D4, 2, "China", 50, 2),
        (D4, 3, "belmar", 10, None),
    ],
    "case_quality_profile": [
        (None, 1, 0, 0, 0, 0, 0, D4, D4),
        ("Arden", 11, 1, 3, 2, 0, 1, D1, D4),
        ("China", 2, 0, 0, 0, 0, 0, D3, D4),
        ("Mainland China", 1, 0, 0, 0, 0, 0, D2, D2),
        ("belmar", 2, 0, 2, 0, 1, 0, D1, D4),
    ],
    "repeated_report_keys": [("Arden", "North", D3, 2, 2, 150, 150, 300)],
    "downward_revisions": [
        ("Arden", "", D4, "recovered", D2, 10, 0, 10),
        ("Arden", "North", D4, "deaths", D3, 4, 2, 2),
        ("Arden", "South", D2, "confirmed", D1, 101, 90, 11),
        ("belmar", "", D4, "confirmed", D1, 20, 10, 10),
        ("belmar", "", D4, "deaths", D1, 0, -1, 1),
    ],
    "new_case_reconciliation": [
        (D1, 0, 0, 221, None, None),
        (D2, 89, 0, 50, 119, -20),
        (D3, 10, 0, 0, 10, 0),
        (D4, 500, 10, 0, 515, 25),
    ],
    "world_total_reconciliation": [
        (None, "country", 1, 9, 9, 0),
        (D1, "country", 4, 221, 1, 0),
        (D2, "country", 3, 340, 7, 100),
        (D3, "country", 3, 350, 4, 0),
        (D4, "country", 4, 860, 9, 100),
        (D4, "no_country", 1, 5, 0, 0),
        (D4, "ship", 1, 7, 1, 0),
    ],
    "population_coverage": [
        ("Arden", D4, 1_000_000, 2_000_000, "overridden"),
        ("Belmar", None, 1000, None, "unused"),
        ("China", D4, 500, None, "matched"),
        ("Nowhere", None, None, 5, "unused"),
        ("belmar", D4, None, None, "missing"),
    ],
    "country_stacked: date = '2021-01-04'": [
        ("confirmed", D4, "Arden", 800, 0, 800),
        ("confirmed", D4, "China", 50, 800, 850),
        ("confirmed", D4, "belmar", 10, 850, 860),
        ("deaths", D4, "Arden", 10, 0, 10),
        ("deaths", D4, "China", 0, 10, 10),
        ("deaths", D4, "belmar", -1, 10, 9),
        ("new_cases", D4, "Arden", 500, 0, 500),
        ("new_cases", D4, "China", 0, 500, 500),
        ("new_cases", D4, "belmar", 0, 500, 500),
    ],
    "province_treemap": [
        ("confirmed", "country", "Arden", None, 800, 1),
        ("confirmed", "country", "China", None, 50, 2),
        ("confirmed", "country", "belmar", None, 10, 3),
        ("confirmed", "province", "Arden", "", 400, 1),
        ("confirmed", "province", "Arden", "North", 400, 2),
        ("confirmed", "province", "China", "Hub", 50, 1),
        ("confirmed", "province", "belmar", "", 10, 1),
        ("deaths", "country", "Arden", None, 10, 1),
        ("deaths", "country", "China", None, 0, 2),
        ("deaths", "country", "belmar", None, -1, 3),
        ("deaths", "province", "Arden", "", 8, 1),
        ("deaths", "province", "Arden", "North", 2, 2),
        ("deaths", "province", "China", "Hub", 0, 1),
        ("deaths", "province", "belmar", "", -1, 1),
    ],
    "new_case_facets: country != 'China'": [
        ("Arden", D1, None, None, 1, 1),
        ("Arden", D2, 89, 6, 1, 1),
        ("Arden", D3, 10, -3, 1, 1),
        ("Arden", D4, 500, 6, 1, 1),
        ("belmar", D1, None, None, 1, 3),
        ("belmar", D4, -10, -1, 1, 3),
    ],
    "new_case_bubbles": [
        ("Arden", D2, 89, 1),
        ("Arden", D3, 10, 1),
        ("Arden", D4, 500, 1),
    ],
    "case_table_upsert: update_id IS NOT NULL OR province = 'South'": [
        ("Arden", "", D1, 90, 1, 0, 89, 1),
        ("Arden", "", D4, 400, 8, 0, 392, 8),
        ("Arden", "South", D1, 101, 0, 0, 101, None),
        ("Arden", "South", D2, 90, 5, 90, -5, None),
        ("China", "Hub", D5, 60, 1, 9, 50, 4),
    ],
    "country_daily_refresh: country = 'Arden' OR change != 'unchanged'": [
        ("Arden", D1, 191, 1, 0, 190, 0, 0, 0, "updated"),
        ("Arden", D2, 290, 7, 100, 183, 99, 6, 100, "updated"),
        ("Arden", D3, 300, 4, 0, 0, 10, -3, -100, "unchanged"),
        ("Arden", D4, 800, 10, 100, 690, 500, 6, 100, "unchanged"),
        ("China", D5, 60, 1, 9, 50, 10, 1, 9, "inserted"),
    ],
    "report_version_history": [
        (1, "Arden", "", D1, 2, T3, None, 90, 1, 0, -30),
        (2, "Arden", "", D1, 1, T1, T3, 120, 1, 0, None),
        (3, "China", "Hub", D5, 1, T2, T2, 70, 0, 0, None),
        (4, "China", "Hub", D5, 2, T2, None, 60, 1, 9, -10),
        (8, "Arden", "", D4, 1, T1, None, 400, 8, 0, None),
    ],
    "world_totals_by_vintage: date NOT BETWEEN '2020-12-29' AND '2021-01-03'": [
        (D4, D1, 4, 241, 1),
        (D4, D4, 4, 860, 9),
        (D5, D1, 4, 211, 1),
        (D5, D4, 4, 860, 9),
        (D5, D5, 1, 60, 1),
    ],
    "stream_location_latest": [
        ("Arden", "", D4, 8, 400, 8, 0, 392, D1, 310),
        ("China", "Hub", D5, 4, 60, 1, 9, 50, None, 0),
    ],
    "stream_update_windows": [
        (dt.datetime(2021, 1, 4, 23), "Arden", 2, 0, 0),
        (T2, None, 1, 0, 0),
        (T2, "Arden", 3, 1, 1),
        (T2, "China", 1, 0, 0),
        (T2, "Mainland China", 1, 0, 0),
    ],
}


def _to_loaded_rows(reports: list[tuple]) -> list[tuple]:
    return [(*row[:2], None, None, str(row[2]), *row[3:]) for row in reports]


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory) -> str:
    populations = [
        ("Arden", 1_000_000, "39"),
        ("China", 500, "N.A."),
        ("Belmar", 1000, "20"),
    ]
    tables = {
        "case_reports": _to_loaded_rows(REPORTS),
        "case_updates": [(*row[:4], str(row[4]), *row[5:]) for row in UPDATES],
        "country_population": [
            (*row[:2], *[None] * 6, row[2], None, None) for row in populations
        ],
        "population_overrides": [("Arden", 2_000_000), ("Nowhere", 5)],
    }
    return write_data_folder(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.partition(":")[0])
def test_query_matches_hand_computed_values(spark, worked_dir, case):
    query_name, _, condition = case.partition(": ")
    actual_df = named_queries()[query_name](spark, worked_dir).filter(
        condition or "true"
    )
    assert to_sorted_rows(actual_df) == EXPECTED[case]


def test_top_n_ties_are_broken_by_name_in_code_point_order(spark, tmp_path):
    names = [*"ABCDEFGHIJKLMNO", "a", "É"]
    reports = [(name, name, date, 5, 0, 0) for name in names for date in (D3, D4)]
    reports += [(name, "É", date, 0, 0, 0) for name in names[:-1] for date in (D1, D4)]
    reports += [("É", "É", D4, 1, 0, 0), ("O", "O", D4, 1, 0, 0)]
    data_dir = write_data_folder(tmp_path, {"case_reports": _to_loaded_rows(reports)})

    def run_query(query_name: str) -> list[tuple]:
        return to_sorted_rows(named_queries()[query_name](spark, data_dir))

    assert [row[2] for row in run_query("top_provinces_per_country")] == names[:15]
    latest_ranking = run_query("leaderboard_history")[-15:]
    assert latest_ranking[:2] == [(D4, 1, "O", 6, 15), (D4, 2, "É", 6, 17)]
    assert latest_ranking[-1] == (D4, 15, "M", 5, 13)
    assert run_query("new_case_bubbles") == [
        ("O", D4, 1, 2),
        ("É", D3, 5, 1),
        ("É", D4, 1, 1),
    ]
    assert run_query("new_case_facets")[-1] == ("É", D4, 1, 0, 5, 1)


def test_chart_handoff_serializes_payloads_in_exact_format(spark, worked_dir):
    totals = [
        (221, 0, 1, 220),
        (340, 100, 7, 233),
        (350, 0, 4, 50),
        (872, 100, 10, 762),
    ]
    daily = dict(zip([D1, D2, D3, D4], totals, strict=True))
    area = [
        {"Date": str(date), "Case": case, "Count": count}
        for date, counts in daily.items()
        for case, count in zip(
            ["Recovered", "Deaths", "Active"], counts[1:], strict=True
        )
    ]
    bar = [
        {"Date": str(date), "Confirmed": row[0], "Deaths": row[2]}
        for date, row in daily.items()
    ]
    payloads = [
        f"'{json.dumps(records, separators=(',', ':'))}'" for records in (area, bar)
    ]
    assert to_sorted_rows(
        named_queries()["chart_payload_handoff"](spark, worked_dir)
    ) == [
        ("area", payloads[0], 12, D1, D4, 1487),
        ("bar", payloads[1], 4, D1, D4, 1783),
    ]
