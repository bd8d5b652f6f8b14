"""Tests that sequence packing places every token exactly once, with no gaps and little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from casetrends.llm import queries
from casetrends.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from casetrends.llm.packing_plan import plan_patterns, solve_nnls
from casetrends.llm.texts import split_words
from casetrends.llm.word_cache import WordCache
from casetrends.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    edge_case_documents,
)
from tests.support import session_with_settings

EOS_ID = 1


def _expected_chunks(
    rows, window: int, tokenizer_name: str = queries.PACKING_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_ID], "<u4"
        )
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            chunks.append((doc_id, start, len(chunk), len(ids), chunk.tobytes()))
    return chunks


def _sequence_lengths(packed: list, window: int) -> list[int]:
    lengths = defaultdict(int)
    for chunk in sorted(packed, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert list(lengths) == list(range(len(lengths)))
    assert max(lengths.values()) <= window
    return list(lengths.values())


def _chunk_documents(
    spark, rows, window: int, tokenizer_name: str = queries.PACKING_TOKENIZER
):
    return chunk_documents(
        documents(spark, rows), queries.tokenizer_file(tokenizer_name), EOS_ID, window
    )


def test_packs_all_tokens_with_little_padding(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    expected = _expected_chunks(zip(table["doc_id"], table["text"], strict=True), 2048)
    packed = queries.packed_pieces(spark, medium_dir).collect()
    assert sorted(chunk[:5] for chunk in packed) == sorted(
        (*span, zlib.crc32(ids), n_tokens) for *span, n_tokens, ids in expected
    )
    assert np.mean(_sequence_lengths(packed, 2048)) > 0.99 * 2048


def test_edge_case_rows_pack_identically_after_repartition(spark):
    rows = [
        *edge_case_documents(),
        (1, "a " * 99),
        (2, "a " * 100),
        *((n, None) for n in range(3, 400)),
    ]
    chunks_df = _chunk_documents(spark, rows, 100)
    packed = pack_chunks(chunks_df, 100).collect()
    assert sorted_tuples(chunk[:5] for chunk in packed) == sorted_tuples(
        _expected_chunks(rows, 100)
    )
    assert sum(100 - length for length in _sequence_lengths(packed, 100)) < 200
    assert sorted_tuples(
        pack_chunks(chunks_df.repartition(3), 100).collect()
    ) == sorted_tuples(packed)


def test_numbering_duplicate_rows_avoids_partition_skew(spark):
    session = session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    duplicates_df = session.range(0, 3000, numPartitions=24).select(
        lit(3).alias("length")
    )
    packed = (
        pack_chunks(duplicates_df, 9).withColumn("task", spark_partition_id()).collect()
    )
    assert _sequence_lengths(packed, 9) == [9] * 1000
    assert max(Counter(chunk.task for chunk in packed).values()) <= 1000


def test_whitespace_preserving_tokenizer_receives_unsplit_text(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    name = "byte_bpe_50k.json"
    assert sorted_tuples(
        _chunk_documents(spark, rows, 8, name).collect()
    ) == sorted_tuples(_expected_chunks(rows, 8, name))


def test_pads_sequences_unless_length_is_power_of_two(spark):
    chunks = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [8, 9, 8, 9])]
    rows = [
        (*position, len(ids), np.array(ids, "<u4").tobytes())
        for *position, ids in chunks
    ]
    packed_df = literal_table(
        spark, rows, "sequence_id int, offset int, length int, ids binary"
    )
    actual = sorted(assemble_sequences(packed_df, pad_id=300, window=6).collect())
    assert [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (0, 3, [0, 2], [5, 6, 7, 300, 300, 300]),
        (1, 4, [0], [8, 9, 8, 9]),
    ]


def test_empty_input_returns_no_rows_and_invalid_chunk_lengths_raise(spark):
    assert pack_chunks(_chunk_documents(spark, [], 2048)).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(literal_table(spark, [(0,), (None,), (9,), (8,)], "length int"), 8)


@settings(deadline=None, max_examples=60)
@given(st.sampled_from([1, 7, 40, 259]), st.integers(1, 3), st.data())
def test_plan_assigns_every_chunk_exactly_once(window, depth, data):
    counts = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**12), max_size=40)
    )
    histogram = np.array([counts.get(length, 0) for length in range(window + 1)])
    assigned_counts = Counter()
    for lengths, repeats in plan_patterns(histogram, depth):
        assert repeats > 0 and 0 < sum(lengths.elements()) <= window
        assigned_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert assigned_counts == counts


def test_nnls_finds_perfect_packing_missed_by_greedy_longest_first():
    histogram = np.bincount([3, 3, 4], minlength=11) * 1000
    assert plan_patterns(histogram, 3) == [({4: 1, 3: 2}, 1000)]


def test_nnls_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(6)
    patterns = rng.integers(0, 30, (60, 3))
    target = np.append(0, rng.integers(0, 900, 29))
    repeats = solve_nnls(patterns, target)
    packing_matrix = np.array([np.bincount(row, minlength=30)[1:] for row in patterns])
    neg_gradient = packing_matrix @ (target[1:] - repeats @ packing_matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-5
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("abé \n", max_size=12), min_size=1)), st.integers(0, 300)
)
def test_word_cache_eviction_does_not_change_token_ids(batches, max_bytes):
    def encode_code_points(words: pa.Array) -> pa.Array:
        return pa.array(
            [list(map(ord, word)) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(max_bytes)
    for texts in batches:
        expected = [list(map(ord, "".join(text.split()))) for text in texts]
        assert (
            cache.encode(split_words(pa.array(texts)), encode_code_points).to_pylist()
            == expected
        )
