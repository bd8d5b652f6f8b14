"""Write web pages to deduplicated WARC files with a capture index, and read them back by URL.

An archive is a directory on a file system accessible to both Spark and PyArrow. It becomes visible
only once fully written. Files from failed task attempts are never indexed or read.
"""

import base64
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    inline,
    length,
    lit,
    sha1,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetrends.llm.capture_index import BLOCK_ENTRIES, search_index, write_index
from casetrends.llm.frames import skew_join, get_shuffle_partitions, store
from casetrends.llm.urls import url_key
from casetrends.llm.warc_records import (
    GzipMemberReader,
    GzipMemberWriter,
    WarcRecord,
    format_record,
    parse_record,
    payload_digest,
)
from casetrends.sources.commits import current_output, replace_output
from casetrends.sources.folders import Folder
from casetrends.workspace import broadcast_if_small

# WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"

_BYTE_RANGE_TYPE = "struct<file: string, offset: bigint, length: bigint>"
_WRITE_RESULT_SCHEMA = f"page_id bigint, url string, sha1 string, is_revisit boolean, record {_BYTE_RANGE_TYPE}"
_CAPTURE_SCHEMA = f"page_id bigint, url string, record {_BYTE_RANGE_TYPE}, response {_BYTE_RANGE_TYPE}"
_READ_RESULT_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_digest string, payload binary"
)
_READ_GROUP_BYTES = 2**18
_BATCH_BYTES = 2**22


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    *,
    captured_at: str = UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 10**9,
    block_entries: int = BLOCK_ENTRIES,
) -> None:
    """Write one record per row, with UTF-8 ``html`` as the payload, and index them by ``url``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is stored as a response and its duplicates as revisits. Rows tied for that id are
    all responses, and a null id sorts lowest. Null HTML is written as an empty payload, and a
    missing URL as ``about:blank``. Other columns are ignored. Any existing archive in
    ``archive_dir`` is overwritten.
    """
    spark = pages.sparkSession
    records = _with_originals(pages, min_revisit_bytes)
    schema = to_arrow_schema(StructType.fromDDL(_WRITE_RESULT_SCHEMA))
    with replace_output(spark, archive_dir) as output_dir:
        uri = Folder(spark, f"{output_dir}/records").uri()

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = _write_files(
                _batches_to_rows(batches), uri, captured_at, max_file_bytes
            )
            return _rows_to_batches(results, schema)

        captures = store(
            records.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA), "captures"
        )
        write_index(
            _build_index_entries(captures), f"{output_dir}/index", block_entries
        )


def find_captures(
    urls: DataFrame, archive_dir: str, *, prefix: bool = False
) -> DataFrame:
    """Return the distinct index entries whose key matches the key of any input ``url``.

    If ``prefix`` is set, match keys by prefix. Each entry has ``page_id``, ``url``, the byte range
    of its ``record`` and, for a revisit, the byte range of the original ``response``.
    """
    keys = urls.select(url_key(col("url")).alias("low")).distinct()
    ranges = keys.withColumn("high", concat("low", lit("\U0010ffff" if prefix else "")))
    matches = search_index(
        ranges, f"{current_output(urls.sparkSession, archive_dir)}/index"
    )
    entries = matches.distinct() if prefix else matches
    return entries.select(inline(array(from_json("value", _CAPTURE_SCHEMA))))


def read_captures(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records for the given index entries using range reads, in file order.

    Each row has ``page_id``, ``url``, ``record_type``, the full ``payload``, its
    ``payload_digest`` and, for a revisit, the original page id in ``refers_to``. The read fails if
    a payload does not match its record's digest.
    """
    spark = captures.sparkSession
    uri = Folder(spark, f"{current_output(spark, archive_dir)}/records").uri()
    schema = to_arrow_schema(StructType.fromDDL(_READ_RESULT_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(_read_records(_batches_to_rows(batches), uri), schema)

    # Index entries are much smaller than their records, so their size must not set the task count.
    partition_keys = col("record.file"), expr(f"record.offset div {_READ_GROUP_BYTES}")
    partitioned = captures.repartition(
        get_shuffle_partitions(captures), *partition_keys
    )
    return (
        partitioned.sortWithinPartitions("record")
        .drop("page_id")
        .mapInArrow(read_partition, _READ_RESULT_SCHEMA)
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the id and URL of the page that each revisit duplicates."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(col("page_id").cast("bigint"), "url", payload, sha1(payload))
    records = records.toDF("page_id", "url", "payload", "sha1")
    duplicate_payloads = (
        records.where(length("payload") >= min_bytes)
        .groupBy("sha1")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    originals = broadcast_if_small(
        store(duplicate_payloads.drop("n_pages"), "shared-payloads")
    )
    original = expr("if(page_id <=> original.page_id, NULL, original)")
    return records.join(originals, "sha1", "left").withColumn("original", original)


def _build_index_entries(captures: DataFrame) -> DataFrame:
    """Build index entries, storing each revisit's response location to avoid a second lookup."""
    responses = captures.where("NOT is_revisit")
    response_ranges = responses.groupBy("sha1").agg(F.min("record").alias("response"))
    revisits = skew_join(captures.where("is_revisit"), response_ranges, "sha1")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        url_key(col("url")).alias("key"),
        to_json(struct("page_id", "url", "record", "response")).alias("value"),
    )


def _write_files(
    pages: Iterator[dict], uri: str, date: str, max_bytes: int
) -> Iterator[dict]:
    for first_page in pages:
        with GzipMemberWriter(uri, ".warc.gz") as writer:
            for page in chain([first_page], pages):
                yield {
                    **{name: page[name] for name in ("page_id", "url", "sha1")},
                    "is_revisit": page["original"] is not None,
                    "record": writer.append(_format_page_record(page, date)),
                }
                if writer.size >= max_bytes:
                    break


def _format_page_record(page: dict, date: str) -> bytes:
    def build_identifiers(capture: dict) -> tuple[str, str]:
        target_uri = quote(capture["url"] or UNKNOWN_URL, safe=punctuation)
        name = f"{target_uri} {capture['page_id']} {page['sha1']} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", target_uri

    record_id, target_uri = build_identifiers(page)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
    }
    if page["original"] is None:
        return format_record(fields, page["payload"], len(page["payload"]))

    record_id, target_uri = build_identifiers(page["original"])
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": target_uri,
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields, b"", len(page["payload"]))


def _read_records(captures: Iterable[dict], uri: str) -> Iterator[dict]:
    with GzipMemberReader(uri) as record_reader, GzipMemberReader(
        uri
    ) as response_reader:
        read_response = lru_cache(maxsize=8)(response_reader.read)
        for capture in captures:
            record = response = parse_record(
                record_reader.read(*capture["record"].values())
            )
            if record.fields["WARC-Type"] == "revisit":
                response = parse_record(read_response(*capture["response"].values()))
            digest = payload_digest(response.payload)
            if record.fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise ValueError(f"Wrong payload for {record.fields['WARC-Record-ID']}")
            yield {
                "page_id": _get_page_id(record),
                "url": capture["url"],
                "record_type": record.fields["WARC-Type"],
                "refers_to": None if response is record else _get_page_id(response),
                "payload_digest": digest,
                "payload": response.payload,
            }


def _get_page_id(record: WarcRecord) -> int | None:
    return (
        int(record.fields["WARC-Page-ID"]) if "WARC-Page-ID" in record.fields else None
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= BLOCK_ENTRIES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
