"""Deduplicate runs of consecutive lines using a suffix array over line ids.

A line's id is its 64-bit hash. A line that occurs once cannot be part of a repeat, so each document
is split into candidate runs of recurring lines. A candidate below the minimum length, such as a
blank line between two paragraphs, can contain neither a run to delete nor its first occurrence.
The remaining candidates are deduplicated, and the suffix array is built over the distinct ones.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    first,
    posexplode,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from casetrends.llm.frames import skew_join, document_key, unique_column_name, store
from casetrends.llm.suffix_array import longest_earlier_matches, suffix_array
from casetrends.workspace import broadcast_if_small

MIN_RUN_CHARS = 50
_EDITED_TEXT_SCHEMA = "text string, n_removed_lines bigint, removed_lines array<struct<start: int, end: int>>"


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Remove from ``text`` every run of lines of at least ``min_chars`` that occurred earlier.

    Lines are split on line feeds, which do not count as characters, and compared exactly. Earlier
    means in a document with a lower id, or starting on an earlier line of the same document, so the
    first occurrence of every line is kept. Null ids sort last, and texts that share an id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.

    ``removed_lines`` lists the deleted line ranges (zero-based, end-exclusive), and
    ``n_removed_lines`` counts the deleted lines. A null text stays null, and a fully duplicated one
    becomes empty. Existing columns with those two names are overwritten; others are preserved.
    """
    run_list = collect_list(struct("start", "end")).alias("runs")
    runs = find_repeated_runs(docs, min_chars).groupBy("key").agg(run_list)
    runs = broadcast_if_small(store(runs, "line-runs"))
    edited_type = StructType.fromDDL(_EDITED_TEXT_SCHEMA)

    def edit_texts(texts: pa.Array, run_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), run_lists.to_pylist(), strict=True)
        edited = [
            _delete_runs(text, doc_runs or [], min_chars) for text, doc_runs in pairs
        ]
        return pa.array(edited, to_arrow_type(edited_type))

    temp_col = unique_column_name(docs, "edited")
    keyed = docs.withColumn(temp_col, document_key())
    # Only serialize texts to and from the Python worker if they contain a repeated run.
    affected_text = when(runs["runs"].isNotNull(), keyed["text"])
    edited = arrow_udf(edit_texts, edited_type).asNondeterministic()(
        affected_text, runs["runs"]
    )
    result_cols = {field: col(temp_col)[field] for field in edited_type.names}
    return (
        keyed.join(runs, keyed[temp_col] == runs["key"], "left")
        .withColumn(temp_col, edited)
        .drop(runs["key"], runs["runs"])
        .withColumns(result_cols | {"text": coalesce(result_cols["text"], "text")})
        .drop(temp_col)
    )


def find_repeated_runs(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Return the document ``key``, ``start`` and ``end`` of maximal line runs seen earlier.

    All runs of at least ``min_chars`` are returned. Shorter ones may be missing or truncated.
    """
    candidates = store(_find_candidate_runs(docs, min_chars), "line-stretches")
    first_occurrence = F.min(struct("key", "start")).alias("origin")
    distinct_runs = candidates.groupBy("sequence").agg(
        first_occurrence, first("symbols").alias("symbols")
    )
    distinct_runs = store(distinct_runs, "distinct-stretches")

    full_duplicates = (
        candidates.select(
            "sequence", "key", "start", expr("start + size(symbols) AS end")
        )
        .join(distinct_runs.select("sequence", "origin"), "sequence")
        .where(struct("key", "start") != col("origin"))
    )
    suffixes = suffix_array(distinct_runs).join(
        distinct_runs.select("sequence", "origin"), "sequence"
    )
    suffixes = suffixes.selectExpr(
        "rank", "lcp", "head", "origin.key.*", "origin.start + offset AS line"
    )
    partial_duplicates = (
        longest_earlier_matches(
            store(suffixes, "suffix-array"), ["id", "version", "line"]
        )
        .groupBy(struct("id", "version").alias("key"), expr("line + matched AS end"))
        .agg(F.min("line").alias("start"))
    )
    return full_duplicates.select("key", "start", "end").unionByName(partial_duplicates)


def _find_candidate_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    split_docs = docs.select(
        document_key().alias("key"), split("text", "\n").alias("lines")
    )
    lines = split_docs.select("key", posexplode("lines").alias("line", "content"))
    line_exprs = "xxhash64(content) AS symbol", "length(content) AS chars"
    lines = store(lines.selectExpr("key", "line", *line_exprs), "line-ids")
    recurring = lines.groupBy("symbol").count().where("count > 1").select("symbol")
    return (
        skew_join(lines, recurring, "symbol", "left_semi")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("line", "symbol", "chars"))).alias("lines"))
        .select("key", posexplode("lines").alias("number", "entry"))
        .groupBy("key", col("entry.line") - col("number"))
        .agg(
            sort_array(collect_list("entry")).alias("lines"),
            F.sum("entry.chars").alias("chars"),
        )
        .where(col("chars") >= min_chars)
        .selectExpr("key", "lines[0].line AS start", "lines.symbol AS symbols")
        .withColumn("sequence", shiftrightunsigned(xxhash64("symbols"), 1))
    )


def _delete_runs(text: str | None, runs: list[dict], min_chars: int) -> tuple:
    if not runs:
        return text, 0, []
    lines = text.split("\n")
    char_offsets = [0, *accumulate(map(len, lines))]
    removed: list[tuple[int, int]] = []
    for start, end in sorted((run["start"], run["end"]) for run in runs):
        if char_offsets[end] - char_offsets[start] < min_chars:
            continue
        if removed and start <= removed[-1][1]:
            removed[-1] = removed[-1][0], max(removed[-1][1], end)
        else:
            removed.append((start, end))

    bounds = [0, *(bound for span in removed for bound in span), len(lines)]
    kept_lines = [
        line for gap in map(slice, bounds[::2], bounds[1::2]) for line in lines[gap]
    ]
    return "\n".join(kept_lines), len(lines) - len(kept_lines), removed
