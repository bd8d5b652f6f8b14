"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import datetime as dt
import random
from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casetrends.operators.cleaning import filter_ship_rows
from casetrends.plans.deliveries import case_files_ingest
from casetrends.plans.inputs import population
from casetrends.sources.case_files import downcast_line_numbers
from casetrends.sources.commits import CommitLog
from casetrends.sources.folders import Folder
from casetrends.sources.tables import table_path
from casetrends.streaming import case_files, feed, totals
from casetrends.streaming.runner import TriggerConfig, with_state_partitions
from tests.odd_rows import HEADER
from tests.support import (
    assert_same_table,
    expected,
    to_sorted_rows,
    session_with_settings,
    write_rows,
)


class StreamSpec(NamedTuple):
    """A stream's source table and the functions that start it and read its output."""

    table: str
    start: Callable[..., StreamingQuery]
    read: Callable[..., DataFrame]


STREAMS = {
    "stream_case_files": StreamSpec(
        "case_files",
        case_files.stream_case_files,
        lambda *args: downcast_line_numbers(
            case_files.read_stream_outputs(*args).cases
        ),
    ),
    "stream_world_totals": StreamSpec(
        "case_reports",
        totals.stream_world_totals,
        lambda *args: totals.world_table(*args).read(),
    ),
    "stream_country_daily": StreamSpec(
        "case_reports",
        totals.stream_country_daily,
        lambda *args: totals.country_table(*args).read(),
    ),
    "stream_location_latest": StreamSpec(
        "case_updates",
        feed.stream_location_latest,
        lambda *args: feed.latest_table(*args).read().drop("last_days"),
    ),
    "stream_update_windows": StreamSpec(
        "case_updates",
        feed.stream_update_windows,
        lambda *args: feed.hourly_table(*args).read(),
    ),
}


def test_ship_rows_and_malformed_lines_go_to_side_outputs(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "case_files")
    case_files.stream_case_files(spark, source, str(tmp_path)).awaitTermination()
    _, ships, rejected = case_files.read_stream_outputs(spark, str(tmp_path))

    assert_same_table(
        downcast_line_numbers(ships),
        filter_ship_rows(case_files_ingest(spark, odd_dir)),
    )
    audit = to_sorted_rows(
        expected("case_files_audit", odd_dir).select(["file_id", "n_rejected"])
    )
    assert to_sorted_rows(rejected.groupBy("file_id").count()) == [
        row for row in audit if row[1]
    ]


def test_running_stream_parses_each_new_csv_with_its_own_header(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = f"{tmp_path}/output"
    inbox.mkdir()
    (inbox / "_hidden.csv").write_text(HEADER)
    csv_contents = [
        f"{HEADER}\nNorth,Arden,0,0,1/2/21,9,1,2",
        "Recovered,Deaths,Confirmed,Date,Country/Region,Province/State\n\n,3,8,1/3/21,Belmar,",
    ]
    query = case_files.stream_case_files(
        spark, str(inbox), output, TriggerConfig("100 milliseconds")
    )
    try:
        for index, text in enumerate(csv_contents):
            (tmp_path / "upload").write_text(text)
            (tmp_path / "upload").rename(inbox / f"{index}.Csv")
            query.processAllAvailable()
    finally:
        query.stop()

    actual = case_files.read_stream_outputs(spark, output).cases.drop("file_id", "date")
    assert to_sorted_rows(actual) == [
        (2, "North", "Arden", 9, 1, 2, 6),
        (3, "", "Belmar", 8, 3, 0, 0),
    ]
    rejected = case_files.read_stream_outputs(spark, output).rejected
    assert to_sorted_rows(rejected.select("line_no", "reason")) == [
        (None, "hidden_name")
    ]


def test_existing_output_with_mismatched_or_missing_checkpoint_raises(
    spark, odd_dir, tmp_path
):
    source = tmp_path / "arrivals.parquet"
    output = tmp_path / "output"
    metadata = output / "lines" / "_checkpoint" / "metadata"

    def add_file_and_run(file_id: int) -> None:
        write_rows(
            source / f"{file_id}.parquet", "case_files", [(file_id, "a.csv", HEADER)]
        )
        case_files.stream_case_files(spark, str(source), str(output)).awaitTermination()

    add_file_and_run(0)
    # Intentionally corrupt the checkpoint metadata: first change its query ID, then delete it.
    metadata.with_name(".metadata.crc").unlink()
    metadata.write_text('{"id":"00000000-0000-0000-0000-000000000000"}')
    with pytest.raises(Exception, match="The checkpoint is at"):
        add_file_and_run(1)
    metadata.unlink()
    with pytest.raises(RuntimeError, match="is lost"):
        add_file_and_run(2)


def test_update_batch_does_not_read_earlier_hours(spark, tmp_path):
    source = tmp_path / "arrivals.parquet"
    output = tmp_path / "output"
    for hour in range(2):
        update = (
            hour,
            dt.datetime(2021, 1, 2, hour),
            None,
            "Arden",
            "1/2/21",
            1,
            1,
            1.0,
        )
        write_rows(source / f"{hour}.parquet", "case_updates", [update])
        feed.stream_update_windows(spark, str(source), str(output)).awaitTermination()
        # Corrupt these files so that any attempt to reread them fails.
        for data_file in (output / "seen_updates").rglob("*.parquet"):
            data_file.write_text("not Parquet")
    assert to_sorted_rows(
        feed.hourly_table(spark, str(output)).read().select("n_updates")
    ) == [(1,), (1,)]


def test_listing_size_stays_bounded_as_commit_log_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("casetrends.sources.commits.MARKERS_PER_FOLDER", 10)
    log = CommitLog(spark, str(tmp_path))
    original_names = Folder.names
    listings = []

    def record_listing(folder: Folder, pattern: str) -> list[str]:
        listings.append(original_names(folder, pattern))
        return listings[-1]

    monkeypatch.setattr(Folder, "names", record_listing)
    committed_paths = []
    for _ in range(60):
        with log.write() as path:
            committed_paths.append(path)
    assert max(map(len, listings)) <= 15
    assert (log.folders(), log.latest(), log.count()) == (
        committed_paths,
        committed_paths[-1],
        60,
    )


def test_stream_starts_in_isolated_session(spark, odd_dir, tmp_path, monkeypatch):
    session = session_with_settings(
        spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    )
    monkeypatch.setattr(session.conf, "set", pytest.fail)
    stream_conf = with_state_partitions(session, 3).conf
    assert stream_conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"

    source = table_path(odd_dir, "case_reports")
    totals.stream_world_totals(session, source, str(tmp_path)).awaitTermination()
    state_store_dirs = (tmp_path / "world" / "_checkpoint" / "state" / "0").glob(
        "[0-9]*"
    )
    assert len(list(state_store_dirs)) == totals.WORLD_STATE_PARTITIONS
