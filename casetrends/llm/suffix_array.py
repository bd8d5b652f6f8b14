"""Distributed suffix array construction and repeated substring detection over many sequences.

Each input row has a unique ``sequence`` id, distributed over the non-negative 64-bit integers, and
a ``symbols`` array of 64-bit hashes. Each sequence ends in a unique terminator that sorts before
all symbols, so matches never cross sequence boundaries.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lead,
    posexplode,
    rank,
    shiftleft,
    struct,
    when,
)

from casetrends.llm.frames import (
    skew_join,
    batches_by_key,
    get_shuffle_partitions,
    store,
    with_prefix_sum,
)

# Groups of up to this many tied suffixes are sorted in a single task, however small the table.
SMALL_GROUP = 256
MAX_BLOCK = 2**17


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Return each suffix's ``sequence``, ``offset``, first symbol (``head``), ``rank`` and ``lcp``.

    Ranks are zero-based; ``lcp`` is the longest common prefix length with the previous suffix by
    rank. Uses prefix doubling: each iteration sorts by twice as many symbols, based on the previous
    iteration's ranks. A sequence leaves the loop as soon as none of its suffixes is tied.
    """
    suffixes = sequences.select(
        "sequence", posexplode("symbols").alias("offset", "head")
    )
    suffixes = suffixes.selectExpr("*", "head AS key", "0L AS rank", "0 AS shared")
    n_active = max_tied = suffixes.count()
    shift_bits = 63 - n_active.bit_length()
    offset_window = Window.partitionBy("sequence").orderBy("offset")

    finished_dfs, depth = [], 0
    while n_active or not finished_dfs:
        is_skewed = max_tied > max(
            SMALL_GROUP, n_active // get_shuffle_partitions(suffixes)
        )
        refined = _refine_ranks(suffixes, depth, is_skewed)
        depth = max(2 * depth, 1)
        next_key = shiftleft(lead("rank", depth).over(offset_window), shift_bits)
        next_columns = {
            "key": coalesce(next_key, -1 - col("sequence")),
            "n_tied": F.max("n_tied").over(Window.partitionBy("sequence")),
        }
        ranked = store(refined.withColumns(next_columns), "suffix-ranks")
        finished_dfs.append(ranked.filter("n_tied = 1").drop("key", "n_tied"))
        suffixes = ranked.filter("n_tied > 1")
        n_active, max_tied = suffixes.agg(count("*"), F.max("n_tied")).first()
    return _with_lcp(reduce(DataFrame.unionByName, finished_dfs), sequences)


def longest_earlier_matches(suffixes: DataFrame, position_cols: list[str]) -> DataFrame:
    """Return the position and longest match length (``matched``) of suffixes with an earlier match.

    ``suffixes`` is a materialised suffix array with the integer columns ``position_cols`` added.
    Suffixes with a common prefix form a rank interval, in which all but the earliest position are
    duplicates. Rank blocks are scanned independently; the few suffixes whose interval crosses a
    block boundary are resolved in a second pass, grouped by first symbol.
    """
    size = min(
        max(suffixes.count() // get_shuffle_partitions(suffixes), SMALL_GROUP),
        MAX_BLOCK,
    )
    df = suffixes.select("rank", "lcp", "head", *position_cols)
    scanned = store(
        _scan_earlier_matches(df, expr(f"rank div {size}"), position_cols, False),
        "suffix-matches",
    )
    unresolved = scanned.filter("matched IS NULL").drop("matched")
    rescanned = _scan_earlier_matches(unresolved, col("head"), position_cols, True)
    return (
        scanned.unionByName(rescanned)
        .filter("matched > 0")
        .select(*position_cols, "matched")
    )


def _refine_ranks(suffixes: DataFrame, depth: int, is_skewed: bool) -> DataFrame:
    """Break rank ties by ``key``. Tied suffixes share their first ``depth`` symbols.

    A rank is the number of smaller suffixes. ``shared`` is the depth at which it last increased:
    the LCP with the previous suffix is at least that value, and less than twice that value.
    """
    suffixes = suffixes.drop("n_tied")
    if is_skewed:
        key_counts = suffixes.groupBy("rank", "key").agg(count("*").alias("n_tied"))
        key_counts = with_prefix_sum(key_counts, ["rank"], "key", col("n_tied"))
        ranked = skew_join(suffixes, key_counts, ["rank", "key"])
    else:
        key_window = Window.partitionBy("rank").orderBy("key")
        n_tied = count("*").over(key_window.rangeBetween(0, 0))
        ranked = suffixes.withColumns(
            {"before": rank().over(key_window) - 1, "n_tied": n_tied}
        )
    min_lcp = when(col("before") > 0, depth).otherwise(col("shared"))
    return ranked.withColumns({"rank": expr("rank + before"), "shared": min_lcp}).drop(
        "before"
    )


def _with_lcp(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute the exact ``lcp`` by comparing the symbols beyond its lower bound, ``shared``.

    Consecutive suffixes whose rank predecessors are also consecutive hit the same mismatch. Only
    the last suffix in such a chain is compared, which avoids quadratic cost on long repeats.
    """
    predecessors = suffixes.selectExpr(
        "rank + 1 AS rank", "sequence AS other", "offset AS shift"
    )
    alignment_keys = ["sequence", "other", "shift"]
    row_number = F.row_number().over(
        Window.partitionBy(*alignment_keys).orderBy("offset")
    )
    chains = (
        suffixes.filter("shared > 1")
        .join(predecessors, "rank")
        .withColumn("shift", col("shift") - col("offset"))
        .withColumn("chain", col("offset") - row_number)
        .groupBy(*alignment_keys, "chain")
        .agg(
            expr("max_by(offset + shared, offset) AS known_end"),
            expr("max_by(shared, offset) AS most"),
            collect_list(struct("offset", "head", "rank")).alias("members"),
        )
    )
    equal_sql = (
        "zip_with(slice(symbols, known_end + 1, most), theirs, (a, b) -> a <=> b)"
    )
    compared = (
        chains.join(
            sequences.selectExpr("sequence AS other", "symbols AS theirs"), "other"
        )
        .withColumn("theirs", expr("slice(theirs, known_end + shift + 1, most)"))
        .join(sequences.select("sequence", "symbols"), "sequence")
        .withColumn(
            "mismatch", expr(f"array_position(array_append({equal_sql}, false), false)")
        )
        .selectExpr("sequence", "members", "int(known_end + mismatch - 1) AS end")
        .select("sequence", "end", inline("members"))
    )
    columns = "sequence", "offset", "head", "rank"
    resolved = suffixes.filter("shared <= 1").selectExpr(*columns, "shared AS lcp")
    return resolved.union(compared.selectExpr(*columns, "end - offset"))


def _scan_earlier_matches(
    df: DataFrame, group_key: Column, position_cols: list[str], is_final: bool
) -> DataFrame:
    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group_batches in batches_by_key(batches, "group"):
            block = pa.concat_batches(list(group_batches))
            positions = list(
                zip(*(block[c].to_numpy().tolist() for c in position_cols), strict=True)
            )
            lcps = block["lcp"].to_numpy().tolist()
            match_lengths = pa.array(
                _resolve_match_lengths(positions, lcps, is_final), pa.int32()
            )
            updated = block.set_column(1, "lcp", pa.array(lcps, pa.int32()))
            yield updated.append_column("matched", match_lengths)

    keyed_df = df.withColumn("group", group_key)
    schema = ", ".join(
        [*(f"`{name}` {dtype}" for name, dtype in keyed_df.dtypes), "matched int"]
    )
    sorted_df = keyed_df.repartition("group").sortWithinPartitions("group", "rank")
    return (
        sorted_df.mapInArrow(scan_partition, schema)
        .filter("matched IS DISTINCT FROM 0")
        .drop("group")
    )


def _resolve_match_lengths(
    positions: list[tuple], lcps: list[int], is_final: bool
) -> list[int | None]:
    """Return each suffix's longest earlier match length, or None if it may lie outside the block.

    A suffix is resolved once each neighbour is at an earlier position or has no common prefix with
    it. It is then popped, and ``lcps`` is updated in place to apply between the remaining suffixes.
    """
    match_lengths: list[int | None] = [None] * len(positions)
    stack: list[int] = []

    def pop_resolved(position: tuple, lcp: int) -> int:
        while stack and (lcp == 0 or position < positions[stack[-1]]):
            top = stack[-1]
            if lcps[top] and (len(stack) == 1 or positions[stack[-2]] > positions[top]):
                break
            match_lengths[stack.pop()] = max(lcps[top], lcp)
            lcp = min(lcps[top], lcp)
        return lcp

    for index, position in enumerate(positions):
        lcps[index] = pop_resolved(position, lcps[index])
        stack.append(index)
    if is_final:
        pop_resolved((), 0)
    return match_lengths
