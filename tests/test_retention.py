"""Tests for finding superseded folders under an output path."""

from pathlib import Path

from pyspark.sql.functions import col

from casetrends.cli import main
from casetrends.sources.commits import CommitLog, replace_output
from casetrends.sources.layered import LayeredTable
from casetrends.sources.retention import find_superseded_folders
from casetrends.sources.tables import literal_table
from casetrends.sources.versioned import VersionedTable
from tests.support import fail_before_commit


def _write_to_temp_path(write_context) -> str:
    with write_context as path:
        Path(path).mkdir(parents=True)
    return path


def test_superseded_runs_are_listed_but_not_deleted(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("casetrends.sources.commits.MARKERS_PER_FOLDER", 2)
    run_paths = [
        _write_to_temp_path(replace_output(spark, str(tmp_path))) for _ in range(3)
    ]
    main(["superseded", "--output", f"{tmp_path}/"])
    assert capsys.readouterr().out.split() == run_paths[:2]
    assert all(Path(run_path).is_dir() for run_path in run_paths)


def test_append_only_output_retains_commits_and_possibly_in_progress_write(
    spark, tmp_path
):
    log = CommitLog(spark, str(tmp_path))
    committed_paths = {
        _write_to_temp_path(log.write()),
        _write_to_temp_path(log.write()),
    }
    with fail_before_commit():
        _write_to_temp_path(log.write())
    [uncommitted_path] = {
        str(path) for path in tmp_path.glob("commit=*")
    } - committed_paths
    assert find_superseded_folders(spark, log.path) == []

    _write_to_temp_path(log.write())
    assert find_superseded_folders(spark, log.path) == [uncommitted_path]


def test_tables_retain_commits_referenced_by_latest_index(spark, tmp_path):
    layered_table = LayeredTable(spark, f"{tmp_path}/layers", "id int")
    versioned_table = VersionedTable(spark, f"{tmp_path}/parts", "id int", col("id"))
    for row_id in (1, 2):
        layered_table.append(literal_table(spark, [(row_id,)], "id int"))
        versioned_table.upsert(literal_table(spark, [(row_id,)], "id int"), ["id"])
    (tmp_path / "notes.txt").write_text("")
    assert find_superseded_folders(spark, str(tmp_path)) == []

    superseded_paths = [
        *sorted(layered_table.paths()),
        CommitLog(spark, versioned_table.path).latest(),
    ]
    layered_table.compact()
    versioned_table.upsert(literal_table(spark, [(2,)], "id int"), ["id"])
    assert find_superseded_folders(spark, str(tmp_path)) == superseded_paths


def test_path_without_commits_has_no_superseded_folders(spark, tmp_path):
    assert find_superseded_folders(spark, f"{tmp_path}/missing") == []
