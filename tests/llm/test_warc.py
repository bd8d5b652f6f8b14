"""Tests for WARC archive round trips, format compliance and index range reads."""

import base64
import gzip
import hashlib
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from casetrends.llm import queries
from casetrends.llm.capture_index import search_shard
from casetrends.llm.urls import url_key
from casetrends.llm.warc import find_captures, read_captures, write_archive
from casetrends.llm.warc_records import GzipMemberReader, format_record, parse_record
from casetrends.sources.commits import current_output
from casetrends.sources.tables import literal_table
from tests.llm.corpus import sorted_tuples, random_text, with_clashing_columns
from tests.support import session_with_settings, fail_before_commit

PAGES = [
    *(
        (n, f"https://s{n % 7}.example.org/{n}", f"<p>{random_text(n % 150, 20)}</p>")
        for n in range(200)
    ),
    *((n, "http://www.example.net/busy", f"visit {n % 3}") for n in range(200, 300)),
    (300, None, None),
    (301, "", ""),
    (302, "no scheme", "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (
        303,
        "http://example.com/a b\r\nWARC-Type: revisit/é",
        random_text("long", 300_000),
    ),
    (None, "http://example.com/no-id", "visit 0"),
    (None, "http://example.com/alone", "alone"),
    *[(304, "http://example.com/twice", "twice")] * 2,
    (304, "http://example.com/same-id", "visit 1"),
]


def _make_pages(spark, rows):
    pages_df = literal_table(spark, rows, "page_id bigint, url string, html string")
    return with_clashing_columns(pages_df)


def _expected_records(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    records = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        matching_ids = {
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        }
        canonical_id = (
            max(matching_ids - {None}, default=None)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append((page_id, url, *type_and_ref, digest, payload))
    return sorted_tuples(records)


def _read(spark, urls: list, archive_dir: str, prefix: bool = False) -> list[tuple]:
    urls_df = literal_table(spark, [(url,) for url in urls], "url string")
    return sorted_tuples(
        read_captures(
            find_captures(urls_df, archive_dir, prefix=prefix), archive_dir
        ).collect()
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("web archive"))
    session = session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    write_archive(
        _make_pages(session, PAGES), archive_dir, max_file_bytes=5000, block_entries=4
    )
    return archive_dir


def test_round_trip_preserves_all_pages(spark, archive):
    assert _read(spark, [url for _, url, _ in PAGES], archive) == _expected_records(
        PAGES
    )


def test_lookup_by_equivalent_url_and_by_prefix(spark, archive):
    captures = _read(
        spark, ["HTTPS://Example.NET:8080/busy#top", "http://example.net/bus"], archive
    )
    assert sorted(row[0] for row in captures) == list(range(200, 300))
    captures = _read(
        spark,
        ["http://s3.example.org", "http://s3.example.org/1"],
        archive,
        prefix=True,
    )
    assert sorted(row[0] for row in captures) == list(range(3, 200, 7))


def test_url_key_reverses_host(spark):
    expected_keys = {
        "http://me@WWW.Blog.Example.org:80/A b?c#d": "org,example,blog)/A%20b?c",
        None: ")/",
    }
    urls_df = literal_table(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(urls_df.url)).collect()) == expected_keys


def test_files_parse_sequentially_as_standard_warc_records(spark, archive):
    records = []
    for path in Path(current_output(spark, archive), "records").glob("*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                header_lines = (
                    line.decode().rstrip() for line in iter(file.readline, b"\r\n")
                )
                headers = dict(line.split(": ", 1) for line in header_lines)
                block = file.read(int(headers["Content-Length"]))
                assert (version, block[:8]) == (b"WARC/1.1\r\n", b"HTTP/1.1")
                assert file.read(4) == b"\r\n\r\n"
                records.append(headers | {"body": block.partition(b"\r\n\r\n")[2]})

    assert len(records) == len(PAGES)
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert len(revisits) == sum(
        record[2] == "revisit" for record in _expected_records(PAGES)
    )
    for revisit in revisits:
        original = records_by_id[revisit["WARC-Refers-To"]]
        assert (revisit["body"], original["WARC-Type"]) == (b"", "response")
        assert revisit["WARC-Payload-Digest"] == original["WARC-Payload-Digest"]


def test_hot_key_spans_shards_and_rare_key_needs_few_range_reads(spark, archive):
    index_dir = f"{current_output(spark, archive)}/index"
    key = "org,example,s3)/94"
    range_reads = []
    shards = [
        tuple(row.values()) for row in pq.read_table(f"{index_dir}/shards").to_pylist()
    ]
    assert (
        sum(
            first_key <= "net,example)/busy" <= last_key
            for first_key, last_key, *_ in shards
        )
        > 1
    )

    class CountingReader(GzipMemberReader):
        def read(self, *byte_range) -> bytes:
            range_reads.append(byte_range)
            return super().read(*byte_range)

    [directory_range] = [shard[2:] for shard in shards if shard[0] <= key <= shard[1]]
    with CountingReader(Path(index_dir).as_uri()) as reader:
        [entry] = search_shard(reader, directory_range, [(key, key)])
    assert json.loads(entry)["page_id"] == 94
    assert len(range_reads) <= 3


def test_small_payloads_are_not_deduplicated_and_failed_write_preserves_archive(
    spark, tmp_path
):
    pages = [
        (n, "http://example.org/", html)
        for n, html in enumerate(["é", "é", "abc", "abc"])
    ]
    write_archive(_make_pages(spark, pages), str(tmp_path), min_revisit_bytes=3)
    with fail_before_commit():
        write_archive(_make_pages(spark, pages[:1]), str(tmp_path))
    assert _read(spark, ["http://example.org/"], str(tmp_path)) == _expected_records(
        pages, 3
    )


def test_parse_record_rejects_truncated_record():
    with pytest.raises(ValueError, match="Damaged"):
        parse_record(format_record({"WARC-Type": "response"}, b"payload", 7)[:-6])


@pytest.mark.parametrize("pages", [PAGES[195:210], []], ids=["some", "none"])
def test_round_trip_query_returns_record_metadata(spark, tmp_path, pages):
    _make_pages(spark, pages).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted_tuples(
        queries.warc_round_trip(spark, str(tmp_path)).collect()
    ) == sorted_tuples(
        (page_id, len(payload), digest, record_type, refers_to)
        for page_id, _, record_type, refers_to, digest, payload in _expected_records(
            pages
        )
    )
