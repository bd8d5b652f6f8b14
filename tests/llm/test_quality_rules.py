"""Tests for quality rule thresholds, and for repetition metrics against brute-force counts."""

import random
import re
from collections import Counter

import pytest

from casetrends.llm import queries
from casetrends.llm.quality_rules import assess_quality, filter_by_quality
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    sorted_tuples,
    edge_case_documents,
    random_text,
    split_words,
)

PHRASE = "a b c d e"
LONG_PHRASE = " ".join(letter * 12 for letter in "vwxyz")
LINE = "Extraordinarily-long-hyphenated-heading"
EXPECTED_VERDICTS = {
    random_text(1, 9): (True, False),
    random_text(2, 10): (False, True),
    f"{PHRASE} {random_text(3, 40)} {PHRASE}": (False, True),
    f"{random_text('motto', 12)}\n{random_text(10, 130)}\n{random_text('motto', 12)}": (
        False,
        True,
    ),
    f"{PHRASE} {random_text(4, 39)} {PHRASE}": (True, False),
    f"{LONG_PHRASE} {random_text(5, 40)} {LONG_PHRASE}": (False, False),
    f"{LINE}\n{random_text(6, 10)}\n{LINE}\n{random_text(7, 10)}\n{LINE}": (
        False,
        False,
    ),
    " click here ".join(random_text(8, 12).split()): (False, False),
    " | ".join(random_text(9, 30).split()): (False, False),
}


def _brute_force(text: str | None) -> dict:
    words = split_words(text)
    word_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    dup_line_chars = sum(
        (count - 1) * sum(map(len, split_words(line)))
        for line, count in line_counts.items()
    )
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "dup_line_share": dup_line_chars / max(word_chars, 1),
    }
    for n in (3, 5, 10):
        ngrams = list(zip(*(words[shift:] for shift in range(n)), strict=False))
        counts = Counter(ngrams)
        covered_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }
        if n == 3:
            ngram_chars = [
                count * sum(map(len, ngram))
                for ngram, count in counts.items()
                if count >= 3
            ]
            metrics["top_3gram_share"] = min(
                max(ngram_chars, default=0) / max(word_chars, 1), 1.0
            )
        else:
            first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
            dup_indices = {
                i + k
                for i, ngram in enumerate(ngrams)
                if i > first_index[ngram]
                for k in range(n)
            }
            metrics[f"dup_{n}gram_share"] = sum(
                len(words[i]) for i in dup_indices
            ) / max(word_chars, 1)
        if n == 5:
            metrics["n_repeat_words"] = len(covered_indices)
    return metrics


def test_metrics_match_brute_force(spark):
    rng = random.Random(4)
    fragments = ["a ", "bé ", "#ccc\t", "a\n", "\n", " "]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(300)]
    rows = [*enumerate(texts), (-1, "again " * 300_000), *edge_case_documents()]
    result_df = assess_quality(documents(spark, rows)).select(
        "doc_id", *_brute_force("")
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        (doc_id, *_brute_force(text).values()) for doc_id, text in rows
    )


def test_verdicts_at_and_beyond_thresholds(spark):
    result_df = assess_quality(documents(spark, enumerate(EXPECTED_VERDICTS))).orderBy(
        "doc_id"
    )
    assert result_df.select("base_failed", "kept").collect() == list(
        EXPECTED_VERDICTS.values()
    )


def test_filter_returns_passing_rows_unchanged(spark):
    filtered_df = filter_by_quality(
        documents(spark, [(None, text) for text in [*EXPECTED_VERDICTS, None, ""]])
    )
    expected = [
        (None, text, *CLASHING_COLUMNS)
        for text, (_, is_kept) in EXPECTED_VERDICTS.items()
        if is_kept
    ]
    assert sorted_tuples(filtered_df.collect()) == sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []


def test_rules_keep_high_quality_and_reject_most_low_quality_documents(
    spark, medium_dir
):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    assessed_df = queries.repetition_rules(spark, medium_dir).join(labels_df, "doc_id")
    high_quality_pass_rate, low_quality_pass_rate = assessed_df.selectExpr(
        "avg(int(kept)) FILTER (WHERE quality = 1 AND NOT base_failed)",
        "avg(int(kept)) FILTER (WHERE quality = 0)",
    ).first()
    assert high_quality_pass_rate == pytest.approx(1, abs=0.02)
    assert low_quality_pass_rate < 0.4
