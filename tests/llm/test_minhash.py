"""Tests for MinHash deduplication and signatures, checked against exact Jaccard similarity."""

import itertools
import random

import numpy as np
import pytest

from casetrends.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates
from casetrends.llm.shingles import signatures
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    sorted_tuples,
    component_min_ids,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.support import simulate_shuffle_loss


def _replace_random_words(text: str, probability: float, rng: random.Random) -> str:
    return " ".join(
        (
            rng.choice(["the", "of", random_text(rng.random(), 1)])
            if rng.random() < probability
            else word
        )
        for word in text.split()
    )


def _make_corpus() -> list[tuple]:
    rng = random.Random(7)
    chain = random_text("chain", 400).split()
    words = random_text("edge", 13).split()
    texts = [
        *(
            _replace_random_words(random_text(n % 3, 120), rng.uniform(0, 0.08), rng)
            for n in range(180)
        ),
        *(
            f"{random_text('passage', 80)} {random_text(('own', n), n)}"
            for n in range(4, 60)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 9)),
        *[random_text("copy", 50)] * 100,
        *(" ".join(words[:length]) for length in (13, 11, 9)),
        *[
            "Two Words",
            "two\twords ",
            "two words more",
            "two",
            "É",
            "é",
            " ",
            "a " * 9,
            "A " * 30,
        ],
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, random_text("copy", 50)), *edge_case_documents()]


def _brute_force(rows: list[tuple], shingle_words: int) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {tuple(words[start : start + shingle_words]) for start in starts}

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [build_shingles(text) for _, text in rows]
    edges = [
        (left, right)
        for (left, a), (right, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    components = component_min_ids(ids, edges)
    return [
        (ids[i], len(shingle_sets[i]), min_id, ids[i] == min_id)
        for i, min_id in enumerate(components)
    ]


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("casetrends.llm.bucket_rest.TILE_SHINGLES", 500)
    rows = [*_make_corpus(), (9000, random_text("long", 200_000) + " and one more")]
    result_df = near_duplicates(documents(spark, rows), MinHashConfig(shingle_words=4))
    expected = sorted_tuples(_brute_force(rows, 4))
    assert sorted_tuples(result_df.collect()) == expected
    simulate_shuffle_loss(spark)
    assert sorted_tuples(result_df.collect()) == expected


def test_finds_pairs_not_covered_by_star_edges(spark, monkeypatch):
    def make_constant_signatures(
        hashes: np.ndarray, offsets: np.ndarray, n_bins: int
    ) -> np.ndarray:
        return np.zeros((len(offsets) - 1, n_bins), np.uint64)

    monkeypatch.setattr("casetrends.llm.shingles.signatures", make_constant_signatures)
    monkeypatch.setattr("casetrends.llm.bucket_rest.TILE_SHINGLES", 5000)
    rows = _make_corpus()
    actual = drop_near_duplicates(
        documents(spark, rows), MinHashConfig(n_bands=1)
    ).collect()
    expected = {
        row
        for row, result in zip(rows, _brute_force(rows, 5), strict=True)
        if result[-1]
    }
    assert sorted_tuples(actual) == sorted_tuples(
        (*row, *CLASHING_COLUMNS) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    rng, estimates = np.random.default_rng(8), []
    for _ in range(60):
        superset = rng.integers(0, 2**64, size, np.uint64)
        subset = superset[: size * 4 // 5]
        hashes = np.append(np.sort(superset), np.sort(subset))
        offsets = np.cumsum([0, size, len(subset)])
        superset_signature, subset_signature = signatures(hashes, offsets, 130)
        assert set(superset_signature) <= set(superset) and set(
            subset_signature
        ) <= set(subset)
        estimates.append(np.mean(superset_signature == subset_signature))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.02)
