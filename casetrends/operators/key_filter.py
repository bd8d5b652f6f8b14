"""Prefilter a large table by a set of keys with a blocked Bloom filter, without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from casetrends import workspace

# A key sets one bit in each 64-bit word of its block.
_WORDS = [f"_word_{i}" for i in range(8)]
# This many keys per block gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32
_BROADCAST_BYTES_PER_BLOCK = 96


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in ``keys_df`` and rows that definitely do not.

    ``keys_df`` must be stored or materialized, and its columns must have the same names and types
    in ``df``; matching is null-safe. It is broadcast as a Bloom filter of three bytes per key, so
    the first result contains some false positives and needs an exact comparison. The filter size
    is capped at the broadcast limit, beyond which the false positive rate gradually increases.
    """
    max_blocks = workspace.MAX_BROADCAST_BYTES // _BROADCAST_BYTES_PER_BLOCK
    n_blocks = max(1, min(keys_df.count() // _KEYS_PER_BLOCK, max_blocks))
    block_idx, bit_hash = _block_index_and_hash(keys_df.columns, n_blocks)
    bloom_df = (
        keys_df.select(block_idx.alias("_block"), bit_hash.alias("_pattern"))
        # Key hashes are cheaper to shuffle than sparse, partially aggregated blocks.
        .repartition("_block")
        .groupBy("_block")
        .agg(
            *(
                bit_or(mask).alias(word)
                for word, mask in _bit_masks(col("_pattern")).items()
            )
        )
    )
    might_match = block_idx == col("_block")
    for word, mask in _bit_masks(bit_hash).items():
        might_match &= col(word).bitwiseAND(mask) != 0
    bloom_df = broadcast(bloom_df)
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def _block_index_and_hash(
    key_cols: Sequence[str], n_blocks: int
) -> tuple[Column, Column]:
    """Return a key's block index and a second hash that selects its bits within the block."""
    key_hash = xxhash64(*key_cols)
    return shiftright(shiftrightunsigned(key_hash, 32) * n_blocks, 32), xxhash64(
        key_hash
    )


def _bit_masks(bit_hash: Column) -> dict[str, Column]:
    """Return a single-bit mask for each word, positioned by six bits of ``bit_hash``."""
    one = lit(1).cast("bigint")
    shifts = (
        shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORDS))
    )
    return {
        word: call_function("shiftleft", one, shift)
        for word, shift in zip(_WORDS, shifts, strict=True)
    }
