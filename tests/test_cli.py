"""Tests for the CLI, run in-process against the test Spark session."""

import pytest

from casetrends.cli import main
from casetrends.jobs.corrections import case_table, country_table
from casetrends.plans.catalog import named_queries
from casetrends.sources.commits import current_output
from casetrends.streaming import totals
from tests.odd_rows import HEADER
from tests.support import assert_same_table, expected


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    """Provide a CLI runner that expands ``DATA`` and ``OUT`` to directories and returns stdout."""

    def run_cli(command: str, *literal_args: str) -> str:
        args = (
            command.replace("DATA", small_dir).replace("OUT", f"{tmp_path}/out").split()
        )
        main([*args, *literal_args])
        return capsys.readouterr().out

    return run_cli


def test_list_describes_every_query(run):
    assert [line.partition(": ")[0] for line in run("list").splitlines()] == list(
        named_queries()
    )


def test_rejects_unknown_query(run):
    with pytest.raises(SystemExit):
        run("query no_such_query --data DATA")


def test_query_writes_result(spark, run, small_dir, tmp_path):
    run("query day_wise --data DATA --output OUT")
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/out"), expected("day_wise", small_dir)
    )


def test_sql_prints_result(run, small_dir):
    output = run("sql --data DATA", "SELECT count(*) AS n FROM day_wise")
    assert f"|{expected('day_wise', small_dir).num_rows}|" in output


def test_reports_run_from_csv_files_and_ingested_table(run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [f",Arden,0,0,1/{day}/21,{day**2},0,0" for day in range(30, 0, -1)]
    (input_dir / "cases.csv").write_text(
        "\n".join([HEADER, *lines, "broken on purpose"])
    )
    (input_dir / "notes.txt").write_text("")
    (tmp_path / "people.csv").write_text("Country,People\nArden,2000000")

    def extract_column(output: str, index: int) -> list[str]:
        return [
            line.split("|")[index].strip()
            for line in output.splitlines()
            if "|Arden" in line
        ]

    output = run(f"query location_daily --case-files {input_dir}")
    assert extract_column(output, 8) == [
        "0",
        *(str(2 * day - 1) for day in range(2, 26)),
    ]
    assert "wrong_field_count" in output and "not_csv" in output

    run(f"ingest --case-files {input_dir} --output OUT")
    assert run("query location_daily --data OUT") == output
    statement = "SELECT country, cases_per_million FROM country_wise_history"
    command = f"sql --data OUT --population {tmp_path}/people.csv --order-by"
    output = run(command, "2 DESC", statement)
    assert extract_column(output, 2)[:3] == ["450.0", "420.0", "392.0"]


def test_ingest_prints_row_count(run, small_dir):
    output = run("ingest --case-files DATA/case_files.parquet --output OUT")
    assert f" {expected('case_files_ingest', small_dir).num_rows} rows" in output


@pytest.mark.parametrize(
    "job", ["export", "analyse --population DATA/country_population.parquet"]
)
def test_jobs_print_output_directory(spark, run, tmp_path, job):
    output = run(f"{job} --case-files DATA/case_files.parquet --output OUT")
    assert output.splitlines()[-1] == current_output(spark, f"{tmp_path}/out")


def test_merge_updates_country_table_and_compact_preserves_upserts(
    spark, run, small_dir, tmp_path
):
    run("merge --data DATA --updates DATA/case_updates.parquet --output OUT")
    expected_table = expected("country_daily_refresh", small_dir).drop_columns("change")
    assert_same_table(country_table(spark, f"{tmp_path}/out").read(), expected_table)

    run("compact --output OUT")
    [compacted_dir] = case_table(spark, f"{tmp_path}/out").paths()
    compacted_df = spark.read.parquet(compacted_dir).drop("issued_at", "part")
    assert_same_table(compacted_df, expected("case_table_upsert", small_dir))


def test_stream_processes_available_data_and_terminates(
    spark, run, small_dir, tmp_path
):
    run(
        "stream country-daily --source DATA/case_reports.parquet --data DATA --output OUT"
    )
    country_df = totals.country_table(spark, f"{tmp_path}/out").read()
    assert_same_table(country_df, expected("stream_country_daily", small_dir))
