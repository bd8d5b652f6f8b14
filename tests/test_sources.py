"""Tests for reading and writing CSV files, JSON records and committed tables."""

import bz2
import gzip
import json
import math
import zlib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from casetrends.jobs.exports import export_json
from casetrends.jobs.ingest import ingest_case_files, ingest_payloads, ingest_population
from casetrends.plans import deliveries
from casetrends.sources.case_files import (
    downcast_line_numbers,
    read_lines,
    parse_typed_lines,
)
from casetrends.sources.commits import CommitLog, current_output
from casetrends.sources.folders import Folder
from casetrends.sources.layered import LAYERS_PER_COMPACTION, LayeredTable
from casetrends.sources.tables import literal_table, read_table, write_table
from casetrends.sources.versioned import VersionedTable
from casetrends.workspace import shared_folder
from tests.odd_rows import HEADER
from tests.support import (
    assert_same_table,
    expected,
    to_sorted_rows,
    session_with_settings,
    fail_before_commit,
    read_table_rows,
    write_rows,
)


def test_csv_directory_yields_same_rows_as_archive(spark, odd_dir, tmp_path):
    for file_id, _, text in read_table_rows(odd_dir, "case_files"):
        (tmp_path / str(file_id)).mkdir()
        (tmp_path / str(file_id) / "daily cases.csv").write_bytes((text or "").encode())
    (tmp_path / "notes.txt").write_text(f"{HEADER}\nA,Arden,0,0,1/2/21,1,1,1")

    accepted_df = parse_typed_lines(read_lines(spark, str(tmp_path))).filter(
        "outcome = 'accepted'"
    )
    actual_df = accepted_df.withColumn(
        "file_id", expr("bigint(split_part(file_name, '/', -2))")
    )
    reference = expected("case_files_ingest", odd_dir)
    assert_same_table(
        downcast_line_numbers(actual_df).select(*reference.column_names), reference
    )


def test_every_file_is_ingested_or_rejected_with_reason(spark, tmp_path):
    content = f"{HEADER}\nA,Arden,0,0,1/2/21,1,1,1".encode()
    valid_files = dict.fromkeys(
        ["a.csv", "B.CSV", "b.Csv", "sub/é [1]+{2}%41*.csv"], content
    ) | {
        "d.CSV.gz": gzip.compress(content),
        "D.CSV.GZ": gzip.compress(content),
        "e.csv.bz2": bz2.compress(content),
        "g.csv.deflate": zlib.compress(content),
    }
    skip_reasons = dict.fromkeys(["c.csv.part", "d.txt"], "not_csv")
    skip_reasons |= dict.fromkeys(
        ["_f.csv", ".g.csv", "_temporary/h.csv"], "hidden_name"
    )
    inbox = tmp_path / "inbox"
    for name in valid_files | skip_reasons:
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(valid_files.get(name, content))

    for _ in range(2):
        accepted, rejected = ingest_case_files(spark, str(inbox), f"{tmp_path}/table")
        assert accepted.count() == len(valid_files)
        actual = rejected.selectExpr(
            "substring_index(file_name, 'inbox/', -1) AS name", "reason"
        )
        assert to_sorted_rows(actual) == sorted(skip_reasons.items())
    assert read_lines(spark, f"{inbox}/d.txt").count() == 2


def test_directory_listing_supports_other_hadoop_filesystems(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "a.csv").write_text(HEADER)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.deliveries.link./inbox", tmp_path.as_uri())
    assert to_sorted_rows(
        read_lines(spark, "viewfs://deliveries/inbox").select("text")
    ) == [(HEADER,)]


def test_ingest_stores_no_raw_lines_and_reads_only_new_files(spark, tmp_path):
    lines = [
        HEADER,
        *(f"{hash(str(n))},Arden,0,0,1/2/21,{n},0,0" for n in range(20_000)),
    ]
    inbox = tmp_path / "inbox"
    shared_dir = Folder(spark, shared_folder(spark))
    inbox.mkdir()
    (inbox / "first.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    size_before = shared_dir.size()
    ingest_case_files(spark, str(inbox), f"{tmp_path}/table")
    assert shared_dir.size() < size_before + 10_000

    # Corrupt the ingested file so that any attempt to reread it fails.
    (inbox / "first.csv.gz").write_text("not gzip")
    (inbox / "second.csv").write_text("\n".join(lines[:2]))
    assert (
        ingest_case_files(spark, str(inbox), f"{tmp_path}/table").accepted.count()
        == 20_001
    )


def test_line_numbers_are_correct_across_partitions(spark, tmp_path):
    lines = [f"A,Arden,0,0,1/2/21,{n},0,0" if n % 7 else "" for n in range(2, 3000)]
    (tmp_path / "large.csv").write_bytes("\r\n".join([HEADER, *lines]).encode())
    session = session_with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "5000"}
    )

    parsed_df = parse_typed_lines(read_lines(session, str(tmp_path))).filter(
        "outcome = 'accepted'"
    )
    assert parsed_df.select(spark_partition_id()).distinct().count() > 10
    session.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    actual = to_sorted_rows(parsed_df.select("line_no", "confirmed"))
    assert actual == [(n, n) for n in range(2, 3000) if n % 7]


def test_malformed_lines_are_rejected_with_reason(spark, tmp_path):
    # These lines are intentionally malformed.
    files = [
        (1, "a.csv", f'{HEADER}\n\nA,B\n"A'),
        (2, "b.csv", "Date,Confirmed\n1/2/21,1"),
    ]
    write_rows(tmp_path / "files.parquet", "case_files", files)
    result = ingest_case_files(spark, f"{tmp_path}/files.parquet", f"{tmp_path}/table")
    assert result.accepted.isEmpty()
    assert to_sorted_rows(result.rejected) == [
        (1, "a.csv", 3, "A,B", "wrong_field_count"),
        (1, "a.csv", 4, '"A', "bad_quoting"),
        (2, "b.csv", 2, "1/2/21,1", "unusable_header"),
    ]


def test_files_are_ingested_exactly_once_across_failures_and_reruns(
    spark, odd_dir, tmp_path
):
    write_rows(
        tmp_path / "first.parquet",
        "case_files",
        read_table_rows(odd_dir, "case_files")[:2],
    )
    archive_path = f"{odd_dir}/case_files.parquet"
    table_path = f"{tmp_path}/table"

    ingest_case_files(spark, f"{tmp_path}/first.parquet", table_path)
    with fail_before_commit():
        ingest_case_files(spark, archive_path, table_path)
    retry = ingest_case_files(spark, archive_path, table_path)
    rerun = ingest_case_files(spark, archive_path, table_path)

    assert_same_table(
        downcast_line_numbers(rerun.accepted), expected("case_files_ingest", odd_dir)
    )
    assert_same_table(rerun.rejected, retry.rejected)


def test_population_columns_are_read_by_position(spark, tmp_path):
    lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}Land (or part),No. of people,Km²,Urban %",
        '"St. Ann, ""&"" Île",5000000000,,N.A.',
        " Bel\\mar ,12",
        "Corvia,N.A.,1,2%,extra",
    ]
    (tmp_path / "list.csv").write_bytes("\r\n".join(lines).encode())
    df = ingest_population(spark, f"{tmp_path}/list.csv", f"{tmp_path}/table")
    assert to_sorted_rows(df) == [
        (" Bel\\mar ", 12),
        ("Corvia", None),
        ('St. Ann, "&" Île', 5 * 10**9),
    ]


def test_malformed_payloads_are_rejected_but_empty_arrays_are_not(
    spark, odd_dir, tmp_path
):
    def is_valid_payload(text: str | None) -> bool:
        try:
            records = json.loads(text[1:-1] if text[0] == text[-1] == "'" else text)
        except (IndexError, TypeError, ValueError):
            return False
        return isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        )

    result = ingest_payloads(
        read_table(spark, odd_dir, "chart_payloads"), "bar", str(tmp_path)
    )
    assert to_sorted_rows(result.rejected) == [
        (payload_id,)
        for payload_id, chart, text in read_table_rows(odd_dir, "chart_payloads")
        if chart == "bar" and not is_valid_payload(text)
    ]


@pytest.mark.parametrize(
    "chart, field, decode",
    [
        ("area", "Count", deliveries.area_payload_decode),
        ("bar", "Deaths", deliveries.bar_payload_decode),
    ],
)
def test_trailing_content_rejects_payload_and_invalid_counts_become_null(
    spark, tmp_path, chart, field, decode
):
    def encode(*counts: str) -> str:
        return f"""[{",".join(f'{{"Date":"2021-01-02","{field}":{count}}}' for count in counts)}]"""

    # These payloads are intentionally malformed.
    malformed = [
        f'{encode("1")},"x":1',
        f'{encode("1")},"records":{encode("2")}',
        f"{encode('1')}]",
    ]
    malformed += [f"{encode('1')},[]", encode("0" + "1" * 1200)]
    invalid_counts = [
        '{"a":1,"a":2}',
        '[{"a":1,"a":2},3]',
        "9" * 1200,
        "0." + "1" * 1200,
        '"_1"',
    ]
    payloads = [*malformed, encode("7", *invalid_counts, "-8")]
    rows = [(payload_id, chart, text) for payload_id, text in enumerate(payloads)]
    write_rows(tmp_path / "chart_payloads.parquet", "chart_payloads", rows)

    actual = [
        (row[0], str(row[2]), row[-1])
        for row in to_sorted_rows(decode(spark, str(tmp_path)))
    ]
    assert actual == [(5, "2021-01-02", count) for count in [7, *[None] * 5, -8]]
    payloads_df = read_table(spark, str(tmp_path), "chart_payloads")
    rejected_df = ingest_payloads(payloads_df, chart, f"{tmp_path}/table").rejected
    assert to_sorted_rows(rejected_df) == [(payload_id,) for payload_id in range(5)]


def test_json_export_round_trips_losslessly(spark, tmp_path):
    values = [
        ('"\\\n\r\t\0', math.inf, 2**63 - 1),
        (" é ", -math.inf, None),
        ("", 0.1, 0),
    ]
    df = literal_table(
        spark, [*values, (None,) * 3], "name string, ratio double, n bigint"
    )
    assert to_sorted_rows(
        export_json(df, str(tmp_path)).drop("record")
    ) == to_sorted_rows(df)


def test_location_json_records_decode_to_full_report(spark, data_dir):
    actual = deliveries.location_report_json(spark, data_dir).toArrow()
    report = expected("location_wise", data_dir)
    assert_same_table(
        actual.drop_columns("record"), report.select(actual.column_names[:-1])
    )

    inf_text = {math.inf: "Infinity", -math.inf: "-Infinity"}
    records = {
        row[:2]: json.loads(row[-1], parse_constant=pytest.fail)
        for row in to_sorted_rows(actual)
    }
    for row in report.to_pylist():
        non_null = {
            key: inf_text.get(value, value)
            for key, value in row.items()
            if value is not None
        }
        assert records[row["country"], row["province"]] == non_null


def test_existing_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    export_json(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "kept"


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        current_output(spark, log.path)
    with pytest.raises(FileExistsError), log.write(), log.write() as committed_path:
        pass
    assert log.folders() == [committed_path]


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    target = VersionedTable(
        spark, str(tmp_path), "week int, name string, n int", col("week")
    )
    rows = [(1, "a", 0), (2, "a", 0), (2, None, 0)]
    target.upsert(literal_table(spark, rows, target.schema), ["week", "name"])
    return target


def test_upsert_rewrites_only_affected_partitions(spark, table):
    old_df, old_paths = table.read(), table.paths()
    table.upsert(
        literal_table(spark, [(2, None, 1), (3, "b", 1)], table.schema),
        ["week", "name"],
    )

    assert to_sorted_rows(table.read()) == [
        (1, "a", 0),
        (2, None, 1),
        (2, "a", 0),
        (3, "b", 1),
    ]
    assert [Path(path).name for path in table.paths() if path in old_paths] == [
        "part=1"
    ]
    assert old_df.agg(F.sum("n")).first()[0] == 0


def test_failed_merge_leaves_table_unchanged(table):
    rows_before = to_sorted_rows(table.read())
    failing_expr = expr("if(name IS NULL, raise_error('stopped'), 9)")
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            table.read(),
            ["week"],
            lambda old_df, _: old_df.withColumn("n", failing_expr),
        )
    assert to_sorted_rows(table.read()) == rows_before


def test_auto_compaction_bounds_layer_count_without_rewriting_base_layer(
    spark, tmp_path
):
    def get_max_per_id(df):
        return df.groupBy("id").agg(F.max("n").alias("n"))

    table = LayeredTable(
        spark, str(tmp_path), "id bigint, n int", ["id"], get_max_per_id
    )
    table.append(spark.range(50_000).withColumn("n", lit(3)))
    [base_path] = table.paths()
    for n in range(10):
        table.append(
            literal_table(spark, [(n, n), (None, 9 - n)], table.schema), {"batch": n}
        )
        assert (
            table.paths()[0] == base_path
            and len(table.paths()) <= LAYERS_PER_COMPACTION
        )

    uncompacted_df = table.read()
    table.compact()
    assert (len(table.paths()), table.note()) == (1, {"batch": 9})
    for df in (uncompacted_df, table.read()):
        assert to_sorted_rows(df.filter("n != 3")) == [
            (None, 9),
            *((n, n) for n in range(4, 10)),
        ]
        assert df.count() == 50_001
