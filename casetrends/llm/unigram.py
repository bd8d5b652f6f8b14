"""SentencePiece Unigram encoding (Viterbi search) and decoding.

Each text is prefixed with a space and segmented into the pieces with the highest total log score;
ties go to the segmentation with the longer last piece. Out-of-vocabulary characters fall back to
one token per UTF-8 byte. Texts are not normalised, and a literal whitespace marker also uses byte
fallback, so the round trip is lossless.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, make_valid_utf8

from casetrends.llm.frames import broadcast_per_worker, unique_column_name
from casetrends.llm.texts import (
    TokenizedTexts,
    binary_array,
    list_array,
    map_texts,
    text_bytes,
    text_slices,
)
from casetrends.llm.trie import DoubleArrayTrie, Matches, build_trie
from casetrends.llm.word_cache import CALL_BYTES, WordCache

WHITESPACE_MARKER = "▁"
# Subtracted from the lowest piece score to give the score of a byte-fallback character.
FALLBACK_PENALTY = 10.0
_SPACE = ord(" ")
_FALLBACK_ID = -1
_LATTICE_BYTES = 2**17


@dataclass(frozen=True)
class UnigramModel:
    """Decoded bytes and log scores by token id, token ids by byte value, and the trie arrays."""

    surfaces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: tuple[np.ndarray, ...]


def load_model(path: str) -> UnigramModel:
    """Load a SentencePiece model, which must have byte fallback and no pieces that span words.

    Unigram scores are used as is. A BPE model stores merge ranks instead, which are converted to
    log probabilities using Zipf's law. Its token ids are preserved, but the segmentation may differ
    from the one its merges would produce.
    """
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    surfaces, pieces, byte_ids = [], {}, {}
    for token_id in range(len(sp)):
        piece_text = sp.id_to_piece(token_id)
        if sp.is_byte(token_id):
            surface = bytes.fromhex(piece_text[3:5])
            byte_ids[surface[0]] = token_id
        elif (
            sp.is_control(token_id) or sp.is_unknown(token_id) or sp.is_unused(token_id)
        ):
            surface = b""
        else:
            surface = piece_text.replace(WHITESPACE_MARKER, " ").encode()
            pieces[surface] = token_id
        surfaces.append(surface)
    if len(byte_ids) < 256 or any(b" " in piece.lstrip(b" ") for piece in pieces):
        raise ValueError(f"{path} lacks byte fallback, or has pieces that span words")

    scores = np.array([sp.get_score(token_id) for token_id in range(len(sp))])
    if (scores == np.rint(scores)).all():
        ranked_ids = sorted(pieces.values(), key=lambda token_id: -scores[token_id])
        weights = 1 / np.arange(1, len(ranked_ids) + 1)
        scores[ranked_ids] = np.log(weights / weights.sum()).astype(np.float32)
    byte_lookup = np.array([byte_ids[byte] for byte in range(256)], np.int32)
    return UnigramModel(surfaces, scores, byte_lookup, tuple(build_trie(pieces)))


def encode(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add token ``ids`` for each ``text`` and a ``round_trip`` flag, set if they decode back to it.

    Null and empty texts yield no tokens. Each row is encoded independently and without truncation,
    so null or duplicate document ids have no effect. Existing ``ids`` and ``round_trip`` columns
    are overwritten; all others are preserved.
    """
    get_codec = broadcast_per_worker(docs.sparkSession, _Codec, vars(model))

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        round_trip = pc.equal(get_codec().decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    temp_col = unique_column_name(docs, "encoded")
    result = map_texts(
        col("text"), encode_batch, "ids array<int>, round_trip boolean", CALL_BYTES
    )
    fields = {field: col(temp_col)[field] for field in ("ids", "round_trip")}
    return docs.withColumn(temp_col, result).withColumns(fields).drop(temp_col)


def decode(df: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode the token ``ids`` into the ``text`` column.

    Null and empty arrays decode to an empty string. Control tokens, null ids and out-of-vocabulary
    ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = broadcast_per_worker(df.sparkSession, _Codec, vars(model))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    data = arrow_udf(decode_batch, "binary")(
        coalesce(col("ids").cast("array<int>"), array())
    )
    return df.withColumn("text", make_valid_utf8(data.cast("string")))


class _Codec:
    """Encodes and decodes batches within a Python worker."""

    def __init__(self, model_fields: dict) -> None:
        model = UnigramModel(**model_fields)
        self._trie = DoubleArrayTrie(*model.trie)
        self._byte_ids = model.byte_ids
        # Append sentinel entries: the byte-fallback score, and an empty surface for invalid ids.
        self._scores = np.append(model.scores, model.scores.min() - FALLBACK_PENALTY)
        self._surfaces = pa.array([*model.surfaces, b""], pa.binary())
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(_pretokenize(texts), self._encode_words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = pc.fill_null(ids.flatten(), -1).to_numpy().view(np.uint32)
        data, starts = text_bytes(
            self._surfaces.take(np.minimum(tokens, len(self._surfaces) - 1))
        )
        offsets = ids.offsets.to_numpy()
        decoded = binary_array(data, starts[offsets - offsets[0]])
        stripped = pc.binary_replace_slice(decoded, 0, 1, "")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            list(map(self._segment, text_slices(words, _LATTICE_BYTES)))
        )

    def _segment(self, words: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(words)
        edges = self._lattice(data, offsets)
        path = _find_best_path(edges, self._scores[edges.value], len(data))
        starts = edges.start[path]
        piece_ids = edges.value[path]

        is_fallback = np.repeat(piece_ids == _FALLBACK_ID, edges.end[path] - starts)
        tokens = np.full(len(data), -1, np.int32)
        tokens[starts] = piece_ids
        tokens[is_fallback] = self._byte_ids[data[is_fallback]]
        positions = np.flatnonzero(tokens >= 0)
        return list_array(tokens[positions], np.searchsorted(positions, offsets))

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> Matches:
        """Return an edge per piece match within a word, plus fallbacks for non-piece characters."""
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        ends = np.append(starts[1:], len(data))
        edges = self._trie.find_all(
            data, starts, np.repeat(offsets[1:], np.diff(offsets))[starts]
        )

        fallback_ends = np.zeros(len(data), np.int64)
        fallback_ends[starts] = ends
        fallback_ends[edges.start[fallback_ends[edges.start] == edges.end]] = 0
        missing = np.flatnonzero(fallback_ends)
        fallbacks = (
            missing,
            fallback_ends[missing],
            np.full(len(missing), _FALLBACK_ID, np.int32),
        )
        return Matches(*map(np.concatenate, zip(edges, fallbacks, strict=True)))


def _pretokenize(texts: pa.Array) -> TokenizedTexts:
    """Prefix each non-empty text with a space, then split before each run of spaces."""
    data, offsets = text_bytes(texts)
    starts = offsets[:-1][np.diff(offsets) > 0]
    data = np.insert(data, starts, _SPACE)
    offsets = offsets + np.searchsorted(starts, offsets)
    is_space = data == _SPACE
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_space[1:] & ~is_space[:-1]
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    words = binary_array(data, splits).view(pa.string()).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(splits, offsets)
    )


def _find_best_path(edges: Matches, scores: np.ndarray, size: int) -> np.ndarray:
    """Return the edge indices of the Viterbi path from position 0 to ``size``, in order.

    Positions that no edge spans are boundaries that every path visits. The segments between them
    are searched in parallel, so the number of steps is the length of the longest segment.
    """
    n_opened = np.bincount(edges.start + 1, minlength=size + 1)
    is_boundary = np.cumsum(n_opened - np.bincount(edges.end, minlength=size + 1)) == 0
    boundaries = np.flatnonzero(is_boundary)
    depths = edges.start - np.repeat(boundaries[:-1], np.diff(boundaries))[edges.start]
    by_depth = np.argsort(
        depths.astype(np.min_scalar_type(depths.max())), kind="stable"
    )

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for start, end in pairwise([0, *np.cumsum(np.bincount(depths))]):
        edge_ids = by_depth[start:end]
        path_scores = scores[edge_ids] + (
            best_scores[edges.start[edge_ids]] if start else 0.0
        )
        is_better = path_scores > best_scores[edges.end[edge_ids]]
        targets = edges.end[edge_ids[is_better]]
        best_scores[targets], backpointers[targets] = (
            path_scores[is_better],
            edge_ids[is_better],
        )

    on_path = np.zeros(size + 1, bool)
    positions = boundaries[1:]
    while len(positions):
        on_path[positions] = True
        positions = edges.start[backpointers[positions]]
        positions = positions[~is_boundary[positions]]
    return backpointers[on_path]
