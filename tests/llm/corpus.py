"""Synthetic test documents and pure-Python reference implementations of shared operator logic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casetrends.sources.tables import literal_table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "node",
    "size",
    "count",
    "length",
    "start",
    "row",
    "runs",
    "lines",
    "edited",
    "encoded",
    "measures",
    "label",
    "blob",
    "blob_id",
    "host",
    "payload",
    "weight",
    "odd.name",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n\t\x0b\x0c\r ",
    "one",
    "  two  words \n",
    "no\xa0break\u2003here\x85\x1c but\x0bhere",
    "Ünïcödé İSTANBUL ΣΟΦΟΣ e\u0301 日本語のテキスト 😀😀 \x00 end",
    "a ▁marker▁ and <s> <|endoftext|> <0x41>",
    "dos\r\nlines\r\ndos\r\n",
)


def random_text(seed: Hashable, n_words: int) -> str:
    """Generate one line of seeded random words with very few duplicates."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("etaoinshrlumwg", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def edge_case_documents(first_id: int = 10_000) -> list[tuple]:
    """Build rows covering unusual and long texts, null, shared and extreme IDs, and duplicates."""
    texts = [*EDGE_CASE_TEXTS, random_text("long", 200_000), "x" * 20_000]
    duplicate_row = (first_id - 2, random_text("twice", 30))
    return [
        *enumerate(texts, first_id),
        (None, random_text("no id", 30)),
        (None, None),
        (first_id - 1, random_text("shared id", 30)),
        (first_id - 1, random_text("other text", 30)),
        (-(2**63), random_text("least id", 30)),
        duplicate_row,
        duplicate_row,
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal ones, each set to its own name."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of document IDs and texts, plus the colliding columns."""
    return with_clashing_columns(
        literal_table(spark, rows, "doc_id bigint, text string")
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum ID in each row's connected component, given edges between row indices."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in nodes} - {None}, default=None)
        for nodes in components
    ]
