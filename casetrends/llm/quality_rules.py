"""Heuristic quality filters based on the share of a text in repeated n-grams and duplicate lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from casetrends.llm.frames import unique_column_name
from casetrends.llm.texts import (
    HASH_BASE,
    TokenizedTexts,
    lengths_to_offsets,
    map_texts,
    mix64,
    split_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# A short phrase can occur twice by chance, even in a short text.
MIN_TOP_OCCURRENCES = 3
# Maximum character shares by n-gram length, from Rae et al. (2021), table A1.
MAX_TOP_NGRAM_SHARES = {2: 0.20, 3: 0.18, 4: 0.16}
MAX_DUP_NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must satisfy. The first two fields are the base rules."""

    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_dup_line_share: float = 0.20
    max_top_ngram_shares: Mapping[int, float] = field(
        default_factory=MAX_TOP_NGRAM_SHARES.copy
    )
    max_dup_ngram_shares: Mapping[int, float] = field(
        default_factory=MAX_DUP_NGRAM_SHARES.copy
    )
    max_symbols_per_word: float = 0.25


DEFAULT_RULES = QualityRules()


def assess_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Compute quality metrics over each full text and evaluate the rules, without a shuffle.

    Returns one row per input row, with ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in repeated 5-grams, including the first occurrence;
    - ``base_failed``: too few words or too many repeated words; ``kept``: all rules pass;
    - ``dup_line_share``, ``dup_Ngram_share``, ``top_Ngram_share``: the shares of ``word_chars`` in
      duplicate lines, in duplicates of earlier n-grams, and in the frequent n-gram with the
      highest coverage;
    - ``symbols_per_word``.

    A null text is treated as empty: all its metrics are 0 and it fails. A value equal to its
    threshold passes. Ids may be null or duplicated, and other columns are ignored.
    """
    with_metrics = docs.select("doc_id", _metrics_column(rules).alias("measures"))
    metrics = col("measures")
    return with_metrics.select(
        "doc_id",
        *(metrics[name].alias(name) for name in COUNT_COLUMNS),
        _fails_base_rules(metrics, rules).alias("base_failed"),
        _passes_all_rules(metrics, rules).alias("kept"),
        *(metrics[name].alias(name) for name in _get_thresholds(rules)),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, with all columns unchanged."""
    tmp_col = unique_column_name(docs, "measures")
    return (
        docs.withColumn(tmp_col, _metrics_column(rules))
        .filter(_passes_all_rules(col(tmp_col), rules))
        .drop(tmp_col)
    )


def _get_thresholds(rules: QualityRules) -> dict[str, float]:
    return {
        "dup_line_share": rules.max_dup_line_share,
        **{
            f"top_{n}gram_share": threshold
            for n, threshold in rules.max_top_ngram_shares.items()
        },
        **{
            f"dup_{n}gram_share": threshold
            for n, threshold in rules.max_dup_ngram_shares.items()
        },
        "symbols_per_word": rules.max_symbols_per_word,
    }


def _fails_base_rules(metrics: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_word_percent * metrics.n_words
    )
    return (metrics.n_words < rules.min_words) | is_repetitive


def _passes_all_rules(metrics: Column, rules: QualityRules) -> Column:
    conditions = (
        metrics[name] <= threshold for name, threshold in _get_thresholds(rules).items()
    )
    return reduce(and_, conditions, ~_fails_base_rules(metrics, rules))


def _metrics_column(rules: QualityRules) -> Column:
    field_types = dict.fromkeys(COUNT_COLUMNS, "bigint") | dict.fromkeys(
        _get_thresholds(rules), "double"
    )
    max_n = max(
        [REPEAT_WINDOW, *rules.max_top_ngram_shares, *rules.max_dup_ngram_shares]
    )

    def compute_metrics_struct(texts: pa.Array) -> pa.Array:
        metrics = _compute_metrics(texts, max_n)
        return pa.StructArray.from_arrays(
            [metrics[name] for name in field_types], list(field_types)
        )

    return map_texts(
        col("text"),
        compute_metrics_struct,
        ", ".join(map(" ".join, field_types.items())),
    )


def _compute_metrics(texts: pa.Array, max_n: int) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    line_words = split_words(lines.flatten())
    text_bounds = line_words.bounds[lines.offsets.to_numpy()]
    words = TokenizedTexts(line_words.vocabulary, line_words.codes, text_bounds)
    char_cumsum = lengths_to_offsets(words.each(pc.utf8_length(words.vocabulary)))
    symbol_cumsum = lengths_to_offsets(
        words.each(pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN))
    )
    word_chars = np.diff(char_cumsum[text_bounds])
    n_symbols = np.diff(symbol_cumsum[text_bounds])

    def sum_per_text(
        starts: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.owners[starts], weights, len(texts)).astype(np.int64)

    def compute_char_share(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        covered_chars = sum_per_text(starts, char_cumsum[ends] - char_cumsum[starts])
        return covered_chars / np.maximum(word_chars, 1)

    dup_lines = np.flatnonzero(_is_duplicate_line(lines) & (line_words.counts > 0))
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "symbols_per_word": n_symbols / np.maximum(words.counts, 1),
        "n_dup_lines": sum_per_text(line_words.bounds[dup_lines]),
        "dup_line_share": compute_char_share(
            line_words.bounds[dup_lines], line_words.bounds[dup_lines + 1]
        ),
    }
    for n, starts, occurrences, is_duplicate in _find_repeated_ngrams(words, max_n):
        metrics[f"dup_{n}gram_share"] = compute_char_share(
            starts[is_duplicate], _disjoint_ends(starts[is_duplicate], n)
        )
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_per_text(
                starts, _disjoint_ends(starts, n) - starts
            )
        ngram_chars = occurrences * (char_cumsum[starts + n] - char_cumsum[starts])
        top_ngram_chars = np.zeros(len(texts), np.int64)
        np.maximum.at(
            top_ngram_chars,
            words.owners[starts],
            ngram_chars * (occurrences >= MIN_TOP_OCCURRENCES),
        )
        metrics[f"top_{n}gram_share"] = np.minimum(
            top_ngram_chars / np.maximum(word_chars, 1), 1.0
        )
    return metrics


def _disjoint_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return n-gram end offsets, clipped to the next start to avoid double-counting words."""
    return starts + np.minimum(np.diff(starts, append=starts[-1:] + n), n)


def _is_duplicate_line(lines: pa.ListArray) -> np.ndarray:
    codes = lines.flatten().dictionary_encode().indices.to_numpy()
    return _is_duplicate_key(pc.list_parent_indices(lines).to_numpy() << 32 | codes)


def _is_duplicate_key(keys: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


class _RepeatedNgrams(NamedTuple):
    n: int
    starts: np.ndarray
    occurrences: np.ndarray
    is_copy: np.ndarray


def _find_repeated_ngrams(
    words: TokenizedTexts, max_n: int
) -> Iterator[_RepeatedNgrams]:
    """Yield the positions of n-grams that repeat within a text, for each n from 2 to ``max_n``.

    An n-gram can repeat only if both its (n-1)-grams do, so each pass extends the rolling hashes
    over fewer positions. Word hashes include the text index to prevent matches across texts.
    """
    word_hashes = mix64(words.owners << 32 | words.codes)
    starts = np.arange(len(word_hashes))
    hashes = word_hashes
    can_extend = np.diff(words.owners) == 0
    for n in range(2, max_n + 1):
        starts = starts[:-1][can_extend]
        hashes = hashes[:-1][can_extend] * HASH_BASE + word_hashes[starts + n - 1]
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        repeated = np.flatnonzero(counts[ngram_ids] > 1)
        starts = starts[repeated]
        hashes = hashes[repeated]
        yield _RepeatedNgrams(
            n, starts, counts[ngram_ids[repeated]], _is_duplicate_key(hashes)
        )
        can_extend = np.diff(starts) == 1
