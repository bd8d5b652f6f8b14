"""End-to-end analysis tests on a small CSV file, with results that can be verified by hand."""

import datetime as dt
import math
from collections.abc import Callable

import pytest

from casetrends.jobs.analysis import AnalysisInputs, run_analysis
from casetrends.jobs.exports import export_world_totals
from casetrends.sources.commits import current_output
from tests.support import to_sorted_rows

# All counts are synthetic test data.
CASES_CSV = """\
Province/State,Country/Region,Date,Confirmed,Deaths,Recovered
,Aland,12/25/20,5,1,0
,Aland,12/26/20,5,1,0
,Aland,1/1/21,5,1,0
,Aland,1/2/21,5,1,0
Hubei,Mainland China,12/25/20,100,2,10
Hubei,Mainland China,12/26/20,120,3,20
Hubei,China,1/1/21,150,4,60
Hubei,China,1/2/21,140,5,50
Beijing,China,12/25/20,10,0,0
Beijing,China,12/26/20,12,0,2.0
Beijing,China,1/1/21,18,2,4
Beijing,China,1/2/21,20,0,6
,Late,1/1/21,3,0,0
,Late,1/2/21,8,0,1
,US,12/25/20,0,0,0
,US,12/26/20,0,0,0
,US,1/1/21,150,3,
,US,1/2/21,200,5,
,Zed,12/25/20,0,0,0
,Zed,12/26/20,0,0,0
,Zed,1/1/21,0,0,0
,Zed,1/2/21,0,0,0
Grand Princess,US,12/26/20,21,0,0
Grand Princess,US,1/1/21,30,1,0
From Diamond Princess,Canada,1/1/21,1,0,0
,Diamond Princess,12/25/20,700,7,300
,MS Zaandam,1/1/21,9,2,0
"""
POPULATION_CSV = """\
Name,Inhabitants (2020),Med. Age
China,64000000,38
Aland,1000000,N.A.
Late,2000000,
United States,331002651,38
"""
DEC_25 = dt.date(2020, 12, 25)
DEC_26 = dt.date(2020, 12, 26)
JAN_1, JAN_2, JAN_3 = (dt.date(2021, 1, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> AnalysisInputs:
    input_dir = tmp_path_factory.mktemp("example")
    (input_dir / "cases.csv").write_text(CASES_CSV)
    (input_dir / "population.csv").write_text(POPULATION_CSV)
    return AnalysisInputs(f"{input_dir}/cases.csv", f"{input_dir}/population.csv")


@pytest.fixture(scope="module")
def dataset(spark, inputs, tmp_path_factory) -> Callable[..., list[tuple]]:
    """Run the analysis and return a function that reads an output dataset as sorted rows."""
    output_dir = str(tmp_path_factory.mktemp("example-output"))
    run_analysis(spark, inputs, output_dir)

    def read_dataset(name: str, *columns: str, where: str = "true") -> list[tuple]:
        df = spark.read.parquet(f"{current_output(spark, output_dir)}/{name}")
        return to_sorted_rows(df.filter(where).select(*(columns or ["*"])))

    return read_dataset


def test_ship_rows_are_separated_and_use_their_own_latest_date(dataset):
    assert len(dataset("clean_cases")) == 22
    assert dataset("ship_latest", "country", "date") == [
        ("Canada", JAN_1),
        ("MS Zaandam", JAN_1),
        ("US", JAN_1),
    ]


def test_deltas_span_country_aliases_and_date_gaps_and_clamp_only_new_cases(dataset):
    assert dataset("country_daily", where="country = 'China'") == [
        ("China", DEC_25, 110, 2, 10, 98, 0, 0, 0),
        ("China", DEC_26, 132, 3, 22, 107, 22, 1, 12),
        ("China", JAN_1, 168, 6, 64, 98, 36, 3, 42),
        ("China", JAN_2, 160, 5, 56, 99, 0, -1, -8),
    ]


def test_daily_world_totals(dataset):
    assert dataset("day_wise") == [
        (DEC_25, 115, 3, 10, 102, 0, 2.61, 8.7, 30.0, 2),
        (DEC_26, 137, 4, 22, 111, 22, 2.92, 16.06, 18.18, 2),
        (JAN_1, 326, 10, 64, 105, 186, 3.07, 19.63, 15.62, 4),
        (JAN_2, 373, 11, 57, 110, 55, 2.95, 15.28, 19.3, 4),
    ]


def test_calendar_week_numbers_reset_each_year(dataset):
    assert dataset("calendar_new_cases") == [
        (DEC_25, 2020, 51, 4, None),
        (DEC_26, 2020, 51, 5, 22),
        (JAN_1, 2021, 0, 4, 189),
        (JAN_2, 2021, 0, 5, 47),
    ]
    assert [row[-1] for row in dataset("calendar_new_countries")] == [None, 0, 2, 0]


def test_country_report_requires_row_from_one_week_earlier(dataset):
    assert dataset("country_wise") == [
        ("Aland", 5, 1, 0, 4, 0, 20.0, 0.0, math.inf, 1000000, 5.0, 5, 0, 0.0),
        ("China", 160, 5, 56, 99, 0, 3.12, 35.0, 8.93, 64000000, 2.0, 132, 28, 21.21),
        ("US", 200, 5, 0, 0, 50, 2.5, 0.0, math.inf, 330541757, 1.0, 0, 200, math.inf),
        ("Zed", 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, None, None, 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("board", "leaders"),
    [
        ("deaths", ["China", "US", "Aland", "Zed"]),
        ("cases_per_million", ["China", "US"]),
        ("week_pct_increase", ["US", "China"]),
    ],
)
def test_leaderboard_handles_ties_thresholds_and_infinity(dataset, board, leaders):
    actual = dataset(
        "country_leaderboards", "rank", "country", where=f"board = '{board}'"
    )
    assert actual == list(enumerate(leaders, 1))


def test_country_without_new_cases_has_open_ended_span(dataset):
    assert dataset(
        "span_gantt", "position", "country", "start_date", "finish_date", "days"
    ) == [
        (1, "Late", JAN_1, JAN_3, 2),
        (2, "US", JAN_1, JAN_3, 2),
        (3, "China", DEC_25, JAN_2, 8),
        (4, "Aland", DEC_25, None, None),
    ]


def test_comparison_uses_built_in_epidemics(dataset):
    assert dataset(
        "epidemic_comparison", "epidemic", "confirmed", "deaths", "mortality"
    )[-2:] == [
        ("SARS", 8096, 774, 9.56),
        ("current", 373, 11, 2.95),
    ]


def test_json_export_totals_include_ship_rows(spark, inputs, tmp_path):
    exported_df = export_world_totals(spark, inputs.case_files, str(tmp_path))
    assert to_sorted_rows(
        exported_df.filter(exported_df.date == JAN_1).drop("date")
    ) == [
        ("area", "Active", 142),
        ("area", "Deaths", 13),
        ("area", "Recovered", 64),
        ("bar", "Confirmed", 366),
        ("bar", "Deaths", 13),
    ]
