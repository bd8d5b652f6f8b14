"""Read case CSV files, resolving columns from each file's own header.

The source is a directory or an archive table with one file per row. Both are first converted to
numbered lines tagged with their file's header layout, then parsed by :func:`parse_lines`.
Spark's CSV reader is unsuitable: it assumes one column order for all files and has no line numbers.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    first,
    floor,
    least,
    lit,
    min_by,
    posexplode_outer,
    replace,
    split,
    struct,
    substr,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from casetrends.functions.counts import parse_count
from casetrends.functions.csv_text import csv_field, split_csv_line
from casetrends.operators.dating import parse_dates
from casetrends.operators.skew import ensure_parallelism
from casetrends.schema import REPORTED_COLUMNS, TYPED_COLUMNS, TYPED_SCHEMA
from casetrends.sources.inbox import file_id, inbox_table, list_inbox, escape_glob
from casetrends.sources.tables import is_parquet_path, literal_table, read_table_at
from casetrends.workspace import broadcast_if_small, materialize, with_scan_order

# Maps each required column to its CSV header name.
HEADERS = {
    "province": "Province/State",
    "country": "Country/Region",
    "date": "Date",
    "confirmed": "Confirmed",
    "deaths": "Deaths",
    "recovered": "Recovered",
}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# When repartitioning for parallelism, keep this many consecutive lines together for compression.
_LINES_PER_CHUNK = 200

ACCEPTED_COLUMNS = ("file_id", "line_no", *TYPED_COLUMNS)
REJECTED_COLUMNS = ("file_id", "file_name", "line_no", "text", "reason")
PARSED_SCHEMA = (
    f"file_id bigint, file_name string, line_no bigint, {TYPED_SCHEMA}, has_bad_count boolean, "
    "text string, reason string, outcome string"
)


def read_lines(
    spark: SparkSession, path: str, excluded_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read numbered lines from an archive table (``*.parquet``), a CSV file or a directory.

    Files whose ``file_id`` is in the materialized ``excluded_ids_df`` are excluded without being
    opened. Any other skipped file in a directory produces one row with the skip reason.
    """
    if is_parquet_path(path):
        return _exclude_files(
            archive_lines(read_table_at(spark, path, "case_files")), excluded_ids_df
        )
    listing = list_inbox(spark, path)
    if excluded_ids_df is not None:
        listing = (
            _exclude_files(inbox_table(spark, listing), excluded_ids_df)
            .select("path", "unread")
            .collect()
        )

    paths = [
        escape_glob(file_path) for file_path, skip_reason in listing if not skip_reason
    ]
    empty_df = literal_table(spark, [], "file_name string, block bigint, text string")
    lines_df = file_lines(scan_text(spark.read, paths) if paths else empty_df)
    return lines_df.unionByName(unread_files(inbox_table(spark, listing)))


def unread_files(inbox_df: DataFrame) -> DataFrame:
    """Return a placeholder row with null ``line_no`` and ``text`` for each skipped file."""
    skipped_df = inbox_df.filter("unread IS NOT NULL").withColumn(
        "text", lit(None).cast("string")
    )
    layout_df = _with_header_layout(skipped_df, col("text"), col("unread"))
    return layout_df.selectExpr(
        "file_id", "file_name", "layout", "bigint(NULL) AS line_no", "text"
    )


def archive_lines(archive: DataFrame) -> DataFrame:
    """Split each ``csv_text`` into numbered lines. Large archives are not shuffled."""
    text = col("csv_text")
    text_without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    lines = split(replace(text_without_bom, lit("\r\n"), lit("\n")), "\n")
    files_df = _with_header_layout(archive.withColumn("lines", lines), col("lines")[0])
    numbered_df = files_df.select(
        "file_id",
        "file_name",
        "layout",
        posexplode_outer("lines").alias("index", "text"),
    ).selectExpr(
        "file_id", "file_name", "layout", "coalesce(index, 0) + 1L AS line_no", "text"
    )
    return ensure_parallelism(
        numbered_df, "file_id", floor(col("line_no") / _LINES_PER_CHUNK)
    )


def scan_text(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read each line as ``text``, with its ``file_name`` and ``block`` start offset."""
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS text",
    )


def file_lines(scanned: DataFrame) -> DataFrame:
    """Assign per-file line numbers to the output of :func:`scan_text`.

    Large files are read in parallel blocks and never moved to a single partition. A line's number
    is its position in its block plus the line count of all preceding blocks. The first pass keeps
    only block counts and file headers; the lines themselves are rescanned rather than cached.
    """
    lines_df = with_scan_order(scanned)
    text = expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
    # Spark uses sort-based aggregation for strings unless a collection aggregate is present.
    # Calling collect_set on each block's single start offset avoids sorting the lines.
    blocks_df = lines_df.groupBy("file_name", col("block").alias("start")).agg(
        collect_set("block")[0].alias("block"),
        F.min("row").alias("first_row"),
        count("*").alias("n"),
        min_by("text", "row").alias("text"),
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    offset = F.sum("n").over(file_window) - col("n") + 1 - col("first_row")
    offsets_df = blocks_df.withColumns(
        {"offset": offset, "header": first(text).over(file_window)}
    )
    metadata_df = _with_header_layout(offsets_df, col("header")).select(
        "file_name",
        "block",
        file_id(col("file_name")).alias("file_id"),
        "offset",
        "layout",
    )
    return lines_df.join(
        broadcast_if_small(materialize(metadata_df)), ["file_name", "block"]
    ).select(
        "file_id",
        "file_name",
        "layout",
        expr("row + offset AS line_no"),
        text.alias("text"),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line and set its ``outcome`` to ``header``, ``accepted`` or ``rejected``.

    Only accepted lines have parsed values, and unparseable counts become null. Rejected lines,
    invalid headers and skipped files keep their ``text`` and get a ``reason``.
    Empty data lines are dropped.
    """
    reason = (
        when(col("layout.unread").isNotNull(), col("layout.unread"))
        .when(least(*(f"layout.{name}" for name in HEADERS)) == 0, "unusable_header")
        .when(col("fields").isNull(), "bad_quoting")
        .when(array_size("fields") != col("layout.n_fields"), "wrong_field_count")
    )
    outcome = expr(
        "if(line_no = 1, 'header', if(reason IS NULL, 'accepted', 'rejected'))"
    )
    is_accepted = col("outcome") == "accepted"
    text_cols = {
        f"{name}_text": when(
            is_accepted, csv_field(col("fields"), col(f"layout.{name}"))
        )
        for name in HEADERS
    }
    has_bad_count = " OR ".join(
        f"{name}_text IS NOT NULL AND {name} IS NULL" for name in REPORTED_COLUMNS
    )
    return (
        lines_df.filter("line_no = 1 OR line_no IS NULL OR text != ''")
        .withColumn("fields", split_csv_line(col("text")))
        .withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .withColumns(text_cols)
        .withColumns(
            {name: parse_count(col(f"{name}_text")) for name in REPORTED_COLUMNS}
        )
        .selectExpr(
            "file_id",
            "file_name",
            "line_no",
            "province_text AS province",
            "country_text AS country",
            "date_text AS report_date",
            *REPORTED_COLUMNS,
            f"{has_bad_count} AS has_bad_count",
            "if(reason IS NULL, NULL, text) AS text",
            "reason",
            "outcome",
        )
    )


def parse_typed_lines(lines_df: DataFrame) -> DataFrame:
    """Apply :func:`parse_lines` and parse dates, returning the columns of :data:`PARSED_SCHEMA`."""
    return parse_dates(parse_lines(lines_df))


def downcast_line_numbers(df: DataFrame) -> DataFrame:
    """Cast ``line_no`` to a 32-bit int. Safe for archived files; files on disk may overflow it."""
    return df.withColumn("line_no", col("line_no").cast("int"))


def _exclude_files(df: DataFrame, file_ids_df: DataFrame | None) -> DataFrame:
    if file_ids_df is None:
        return df
    return df.join(broadcast_if_small(file_ids_df), "file_id", "left_anti")


def _with_header_layout(
    df: DataFrame, header: Column, skip_reason: Column | None = None
) -> DataFrame:
    """Add ``layout``: the header's field count and each required column's position (0 if missing)."""
    positions = (
        coalesce(array_position("names", header_name), lit(0)).cast("int").alias(name)
        for name, header_name in HEADERS.items()
    )
    layout = struct(
        array_size("names").alias("n_fields"),
        *positions,
        lit(skip_reason).cast("string").alias("unread"),
    )
    return df.withColumn("names", split_csv_line(header)).withColumn("layout", layout)
