"""Tests for Unigram tokenization: parity with SentencePiece and encode/decode round trips."""

import struct

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from casetrends.llm import queries, unigram
from casetrends.llm.trie import build_trie
from casetrends.sources.tables import literal_table
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    sorted_tuples,
    edge_case_documents,
)

# Piece type and model type enum values from the SentencePiece model format.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
BYTE = 6
UNIGRAM = 1


def _serialize_model(pieces: list[tuple[str, float, int]]) -> bytes:
    """Serialize a Unigram model to protobuf, with byte fallback and no normalization."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    encoded_pieces = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    trainer_spec = encode_field(2, bytes([0x18, UNIGRAM, 0x98, 0x02, 1]))
    normalizer_spec = encode_field(
        3, encode_field(1, b"identity") + bytes([0x18, 1, 0x20, 0])
    )
    return b"".join([*encoded_pieces, trainer_spec, normalizer_spec])


def _make_small_model(path, scores: dict[str, float]) -> unigram.UnigramModel:
    byte_pieces = [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]
    normal_pieces = [(piece, score, NORMAL) for piece, score in scores.items()]
    path.write_bytes(
        _serialize_model([("<unk>", 0, UNKNOWN), *byte_pieces, *normal_pieces])
    )
    return unigram.load_model(str(path))


@pytest.fixture(scope="module")
def model() -> unigram.UnigramModel:
    return unigram.load_model(queries.tokenizer_file(queries.SENTENCEPIECE_MODEL))


@settings(deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=3), max_size=30), st.data())
def test_trie_finds_all_occurrences_of_every_key(keys, data):
    values = {key: i for i, key in enumerate(sorted(keys))}
    text = b"".join(data.draw(st.lists(st.sampled_from([*values, b"\0", b"\xff"]))))
    starts = np.arange(len(text))
    limits = np.full(len(text), len(text))
    matches = build_trie(values).find_all(np.frombuffer(text, np.uint8), starts, limits)
    assert sorted(zip(*matches, strict=True)) == sorted(
        (i, i + len(key), values[key])
        for key in keys
        for i in starts
        if text.startswith(key, i)
    )


def test_prefers_best_total_score_over_longest_match_and_uses_byte_fallback(
    spark, tmp_path
):
    scores = {
        "▁": -1.5,
        "▁ab": -1.0,
        "▁a": -2.0,
        "bc": -2.0,
        "b": -3.0,
        "c": -6.0,
        "cc": -7.0,
    }
    small_model = _make_small_model(tmp_path / "small.model", scores)
    rows = unigram.encode(
        documents(spark, enumerate(["abc", "ab é", "ccc"])), small_model
    ).collect()
    assert [
        [small_model.surfaces[token_id] for token_id in row.ids] for row in rows
    ] == [
        [b" a", b"bc"],
        [b" ab", b" ", b"\xc3", b"\xa9"],
        [b" ", b"c", b"cc"],
    ]


def test_rejects_pieces_that_span_words(tmp_path):
    with pytest.raises(ValueError, match="span words"):
        _make_small_model(tmp_path / "spanning.model", {"a▁b": -1.5})


def test_segmentation_scores_match_sentencepiece(spark, small_dir, model):
    processor = sentencepiece.SentencePieceProcessor(
        queries.tokenizer_file(queries.SENTENCEPIECE_MODEL)
    )
    type_checks = {
        UNKNOWN: processor.is_unknown,
        CONTROL: processor.is_control,
        BYTE: processor.is_byte,
    }
    pieces = [
        (
            processor.id_to_piece(token_id),
            score,
            next((t for t in type_checks if type_checks[t](token_id)), NORMAL),
        )
        for token_id, score in enumerate(model.scores)
    ]
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=_serialize_model(pieces)
    )
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    text_by_id = dict(zip(table["doc_id"], table["text"], strict=True))

    rows = queries.sentencepiece_tokens(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(text_by_id)
    for row in rows:
        reference_score = model.scores[reference.encode(text_by_id[row.doc_id])].sum()
        # SentencePiece sums in single precision, so its segmentation can be slightly suboptimal.
        assert (
            -1e-6
            <= model.scores[row.ids].sum() - reference_score
            <= 1e-5 * abs(reference_score)
        )
        assert row.round_trip and processor.decode(row.ids) == text_by_id[row.doc_id]


def test_edge_case_rows_round_trip(spark, model):
    rows = edge_case_documents()
    encoded_df = unigram.encode(documents(spark, rows), model)
    decoded_df = unigram.decode(encoded_df.drop("text"), model).drop("ids")
    assert sorted_tuples(decoded_df.collect()) == sorted_tuples(
        (doc_id, *CLASHING_COLUMNS, True, text or "") for doc_id, text in rows
    )


def test_decode_handles_null_special_and_invalid_token_ids(spark, model):
    word_id = model.surfaces.index(b" word")
    id_lists = [
        None,
        [],
        [1, word_id, None, -5, 10**6, word_id, 2],
        [int(model.byte_ids[0xFF])],
    ]
    ids_df = literal_table(spark, [(ids,) for ids in id_lists], "ids array<int>")
    texts = [row.text for row in unigram.decode(ids_df, model).collect()]
    assert texts == ["", "", "word word", "\ufffd"]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        unigram.decode(unigram.encode(documents(spark, []), model), model).collect()
        == []
    )
