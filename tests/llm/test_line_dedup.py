"""Tests for the suffix array and line deduplication, checked against brute-force references."""

import itertools
import os
import random
from collections import defaultdict

import pytest

from casetrends.llm.frames import store
from casetrends.llm.line_dedup import (
    MIN_RUN_CHARS,
    remove_repeated_lines,
    find_repeated_runs,
)
from casetrends.llm.suffix_array import longest_earlier_matches, suffix_array
from casetrends.sources.tables import literal_table
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    sorted_tuples,
    edge_case_documents,
    random_text,
)

PASSAGE = random_text("passage", 60)
MENU = "\n".join(f"menu item {i}" for i in range(6))
EXAMPLE_CASES = {
    1: (f"first\n{PASSAGE}\n{MENU}", f"first\n{PASSAGE}\n{MENU}", []),
    2: (f"before\n{PASSAGE}\nafter", "before\nafter", [(1, 2)]),
    3: (f"{MENU}\nown\nmenu item 3", "own\nmenu item 3", [(0, 6)]),
    4: (f"first\n{PASSAGE}\n{MENU}", "", [(0, 8)]),
    5: ("\n".join([PASSAGE.upper()] * 4), PASSAGE.upper(), [(1, 4)]),
}


def _random_documents() -> list[tuple]:
    rng = random.Random(2)
    lines = ["", "a", "b" * 9, "c" * 17, "d" * 25]

    def make_text(n_lines: int) -> str:
        return "\n".join(
            rng.choice([*lines, str(rng.random())]) for _ in range(n_lines)
        )

    return [(doc_id, make_text(doc_id % 23)) for doc_id in range(100, 300)]


def _brute_force(rows: list[tuple]) -> dict[tuple, str | None]:
    seen_suffixes, results = defaultdict(list), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        for start, line in enumerate(lines):
            suffix = lines[start:]
            run = max(
                (os.path.commonprefix([suffix, seen]) for seen in seen_suffixes[line]),
                default=[],
            )
            if sum(map(len, run)) >= MIN_RUN_CHARS:
                removed_indices.update(range(start, start + len(run)))
            seen_suffixes[line].append(suffix)
        retained_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = text and "\n".join(retained_lines)
    return results


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    example_rows = [(doc_id, text) for doc_id, (text, _, _) in EXAMPLE_CASES.items()]
    return [
        *example_rows,
        (None, PASSAGE),
        *_random_documents(),
        *edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def result(spark, rows) -> list:
    return remove_repeated_lines(documents(spark, rows)).collect()


def test_removes_long_repeated_runs_and_keeps_isolated_short_lines(result):
    actual = {
        row.doc_id: (row.text, row.removed_lines)
        for row in result
        if row.doc_id in EXAMPLE_CASES
    }
    assert actual == {
        doc_id: (text, removed) for doc_id, (_, text, removed) in EXAMPLE_CASES.items()
    }
    for row in result:
        assert row.n_removed_lines == sum(
            end - start for start, end in row.removed_lines
        )


def test_matches_brute_force_and_preserves_other_columns(result, rows):
    expected = _brute_force(rows)
    assert sum(expected[row] != row[1] for row in rows) > 50
    assert sorted_tuples(row[:-2] for row in result) == sorted_tuples(
        (row[0], expected[row], *CLASHING_COLUMNS) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_suffix_ranks_lcps_and_earlier_matches_agree_with_naive_sort(
    spark, monkeypatch
):
    monkeypatch.setattr("casetrends.llm.suffix_array.MAX_BLOCK", 7)
    rng = random.Random(3)
    symbols = [rng.randrange(-(2**63), 2**63) for _ in range(3)]
    contents = [
        rng.choices(symbols, [6, 2, 1], k=length % 19 + 1) for length in range(70)
    ]
    contents += [
        contents[-1],
        symbols[:1] * 30,
        symbols * 10,
        symbols[1:] + symbols * 8,
    ]
    sequences = {rng.randrange(2**63): content for content in contents}
    sequences_df = literal_table(
        spark, sequences.items(), "sequence bigint, symbols array<bigint>"
    )
    suffixes_df = store(suffix_array(sequences_df), "suffixes")

    suffixes = {
        (key, offset): seq[offset:]
        for key, seq in sequences.items()
        for offset in range(len(seq))
    }
    sorted_positions = sorted(suffixes, key=lambda pos: (suffixes[pos], -pos[0]))

    def compute_lcp(*positions: tuple) -> int:
        return len(os.path.commonprefix([suffixes[pos] for pos in positions]))

    lcps = [0, *itertools.starmap(compute_lcp, itertools.pairwise(sorted_positions))]
    assert sorted(
        suffixes_df.select("rank", "sequence", "offset", "lcp").collect()
    ) == [(rank, *pos, lcps[rank]) for rank, pos in enumerate(sorted_positions)]
    match_lengths = {
        pos: max(
            (compute_lcp(pos, other) for other in sorted_positions if other < pos),
            default=0,
        )
        for pos in sorted_positions
    }
    matches = longest_earlier_matches(suffixes_df, ["sequence", "offset"]).collect()
    assert sorted(matches) == sorted(
        (*pos, length) for pos, length in match_lengths.items() if length
    )


def test_skips_short_spans_but_counts_short_lines_within_run(spark):
    first, second = "a" * 25, "é" * 25
    rows = [
        (1, f"one\n\ntwo\n{first}\nthree"),
        (2, f"{first}\n\n{second}\nfour"),
        (3, f"five\n{first}\n\n{second}"),
        (4, f"six\n\n{second}\nseven"),
    ]
    docs_df = documents(spark, rows)
    assert {run.key.id for run in find_repeated_runs(docs_df, 50).collect()} == {3}
    actual = remove_repeated_lines(docs_df, 50).select("doc_id", "text").collect()
    assert sorted(actual) == [*rows[:2], (3, "five"), rows[3]]
