"""Pack tokenized documents into training sequences with minimal padding."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from casetrends.llm.frames import broadcast_per_worker, store, with_prefix_sum
from casetrends.llm.packing_plan import PackingPattern, plan_patterns
from casetrends.llm.texts import (
    binary_array,
    lengths_to_offsets,
    release_memory,
    split_words,
    text_slices,
)
from casetrends.llm.word_cache import CALL_BYTES, WordCache
from casetrends.sources.tables import literal_table

CONTEXT_LENGTH = 2048
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = (
    "length bigint, first_piece bigint, n_pieces bigint, "
    "first_sequence bigint, per_sequence bigint, first_offset bigint"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
# A tokenizer is assumed to ignore whitespace if this text encodes the same whole and word by word.
_TOKENIZER_PROBE_TEXT = (
    " It's  2 o'clock,\tNew York!\r\n\n\x0b\x0ce ́ Été 1 000 . . . x "
)
_TOKENIZER_CALL_BYTES = 2**14


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split only documents longer than ``window``.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (encoded as little-endian uint32). A null or empty text yields one
    chunk containing ``eos_id``. Rows with null or duplicate ids are processed too. Other columns
    are ignored. ``tokenizer_file`` is a local file in the ``tokenizers`` library's format.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_tokenizer = broadcast_per_worker(
        docs.sparkSession, _BatchTokenizer, tokenizer_json
    )

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in text_slices(batch["text"], CALL_BYTES):
                yield _build_chunk_batch(
                    doc_ids[: len(texts)], get_tokenizer().encode(texts), eos_id, window
                )
                doc_ids = doc_ids[len(texts) :]
        release_memory()

    columns = col("doc_id").cast("bigint"), col("text").cast("string")
    return (
        docs.select(*columns)
        .toDF("doc_id", "text")
        .mapInArrow(chunk_batches, _CHUNK_SCHEMA)
    )


def pack_chunks(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, depth: int = 3
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Each ``length`` must be between 1 and ``window``; all other columns pass through. Only the
    length histogram is collected to the driver, so the packing plan's size is bounded by ``window``.
    Chunks of equal length are ranked by content hash, and the rank determines their slot in the
    plan, so the result does not depend on how the input is partitioned.
    """
    keyed = chunks.select(
        col("length").cast("bigint").alias("length"),
        xxhash64("*").alias("key"),
        spark_partition_id().alias("part"),
        struct("*").alias("piece"),
    )
    materialized = store(keyed, "pieces")
    slots = _build_slots(
        chunks.sparkSession,
        plan_patterns(_compute_length_histogram(materialized, window), depth),
    )
    assigned = (
        _with_rank_within_length(materialized)
        .join(broadcast(slots), "length")
        .withColumn("turn", col("before") - col("first_piece"))
        .filter("turn >= 0 AND turn < n_pieces")
    )
    packed_chunk = (
        col("piece")
        .withField("sequence_id", expr("first_sequence + turn div per_sequence"))
        .withField("offset", expr("first_offset + turn % per_sequence * length"))
    )
    return assigned.select(packed_chunk.alias("piece")).select("piece.*")


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``.

    Each sequence is padded to ``window`` unless its token count is a power of two.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    n_padding = when(bit_count("n_tokens") == 1, 0).otherwise(window - col("n_tokens"))
    padded_ids = rpad(
        aggregate(
            "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
        ),
        ((col("n_tokens") + n_padding) * _TOKEN_ID_DTYPE.itemsize).cast("int"),
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded_ids.alias("ids"))


class _BatchTokenizer:
    """Tokenizer that caches ids per word if that matches whole-text encoding on a probe text."""

    def __init__(self, tokenizer_json: str) -> None:
        # A Spark task has one core; by default the library starts a thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache()
        probe = pa.array([_TOKENIZER_PROBE_TEXT])
        self._by_word = self._encode_by_word(probe).equals(self._encode_whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(split_words(texts), self._encode_whole)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        id_batches = []
        for text_batch in text_slices(texts, _TOKENIZER_CALL_BYTES):
            strings = text_batch.to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(id_batches)


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_id: int, window: int
) -> pa.RecordBatch:
    doc_offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.values.to_numpy().astype(_TOKEN_ID_DTYPE), doc_offsets[1:], eos_id
    )
    doc_lengths = np.diff(doc_offsets) + 1
    n_chunks = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(token_ids)), n_chunks)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_chunks)[doc_indices]
    ) * window
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": binary_array(tokens, lengths_to_offsets(lengths)),
        }
    )


def _with_rank_within_length(chunks: DataFrame) -> DataFrame:
    """Add ``before``, the zero-based rank by ``key`` among chunks of the same length.

    Duplicate chunks are counted and numbered per input partition (``part``) to avoid skew from
    shuffling every copy of a heavily duplicated row to one task.
    """
    group_keys = ["key", "part", "length"]
    group_offsets = with_prefix_sum(
        chunks.groupBy(*group_keys).count(), ["length"], "key", col("count")
    )
    # Materialize so that groups tied on key keep their order across task retries.
    group_offsets = store(group_offsets.drop("count"), "piece-lots")
    rank_in_group = (
        row_number().over(Window.partitionBy(*group_keys).orderBy(lit(0))) - 1
    )
    return chunks.join(group_offsets, group_keys).withColumn(
        "before", col("before") + rank_in_group
    )


def _compute_length_histogram(chunks: DataFrame, window: int) -> np.ndarray:
    length_bucket = when(col("length").between(1, window), col("length")).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for length, count in chunks.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length between 1 and {window}")
    return histogram


def _build_slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup from chunk ranks to sequences and offsets, one row per pattern and length."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, count in lengths.items():
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    count * repeats,
                    first_sequence,
                    count,
                    offset,
                )
            )
            assigned_counts[length] += count * repeats
            offset += length * count
        first_sequence += repeats
    return literal_table(spark, rows, _SLOT_SCHEMA)
