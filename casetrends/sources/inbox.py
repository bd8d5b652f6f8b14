"""Discover CSV input files in a directory and record why other files are skipped."""

import re
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode, xxhash64

from casetrends.sources.folders import Folder
from casetrends.sources.tables import literal_table

# File extensions of the compression codecs that Spark can read.
CODECS = ("gz", "bz2", "deflate", "lz4", "snappy", "zst")
CSV_EXTENSIONS = (".csv", *(f".csv.{codec}" for codec in CODECS))
# Case-insensitive glob matching CSV_EXTENSIONS, for Spark's file sources.
CSV_GLOB = re.sub(
    "[a-z]",
    lambda match: f"[{match[0]}{match[0].upper()}]",
    f"*{{{','.join(CSV_EXTENSIONS)}}}",
)


def list_inbox(spark: SparkSession, path: str) -> list[tuple[str, str | None]]:
    """List every file under ``path`` with its skip reason, or None if it should be read.

    The reason is ``hidden_name`` if the file or an intermediate directory starts with ``_`` or
    ``.``, which Spark ignores, and otherwise ``not_csv`` for an unsupported extension. The
    extension is not checked when ``path`` is a single file.
    """
    folder = Folder(spark, path)
    root = folder.qualified()

    def get_skip_reason(parts: list[str], check_extension: bool) -> str | None:
        if any(
            part[0] == "." or (part[0] == "_" and "=" not in part) for part in parts
        ):
            return "hidden_name"
        return (
            "not_csv"
            if check_extension and not parts[-1].lower().endswith(CSV_EXTENSIONS)
            else None
        )

    if folder.is_file():
        return [(root, get_skip_reason(root.split("/")[-1:], False))]
    entries = (
        (file_path, file_path[len(root) :].strip("/").split("/"))
        for file_path in folder.files()
    )
    return [(file_path, get_skip_reason(parts, True)) for file_path, parts in entries]


def inbox_table(
    spark: SparkSession, listing: Iterable[tuple[str, str | None]]
) -> DataFrame:
    """Convert a listing to a DataFrame of ``path``, ``unread``, ``file_name`` and ``file_id``."""
    rows = [(path, skip_reason, quote(path, "/:=")) for path, skip_reason in listing]
    files_df = literal_table(
        spark, rows, "path string, unread string, file_name string"
    )
    return files_df.withColumn("file_id", file_id(col("file_name")))


def file_id(file_name: Column) -> Column:
    """Hash a file's normalized URL, so that equivalent URLs get the same ID."""
    path = url_decode(replace(file_name, lit("+"), lit("%2B")))
    return xxhash64(replace(path, lit(":///"), lit(":/")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
