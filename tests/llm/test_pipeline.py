"""Tests for the output of each pipeline stage, using an example corpus with edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from casetrends.llm import queries
from casetrends.llm.frames import store
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    random_text,
)

PASSAGE = random_text("passage", 60)
STORY = random_text("story", 200)
EXTRA_COLUMNS = ("findings", "removed_lines", "n_removed_lines", "kept", "ids")
# Each case lists the document ID, input text, and expected text after each stage until dropped.
EXAMPLE_CASES = [
    (1, *[f"{random_text(1, 30)}\n{PASSAGE}"] * 5),
    (2, "spam " * 50),
    (3, None),
    (4, *[f"{random_text(1, 30)}\n{PASSAGE}"] * 2),
    (5, *[f"{PASSAGE}\n{random_text(5, 30)}"] * 2, *[random_text(5, 30)] * 3),
    (6, *[STORY] * 5),
    (7, *[f"{STORY.upper()} indeed"] * 3),
    # This password is made up for the test.
    (
        8,
        *[f"{random_text(8, 30)} password=madeup1"] * 4,
        f"{random_text(8, 30)} [REDACTED]",
    ),
    (9, *[random_text(9, 30)] * 5),
    (9, *[random_text(9, 30)] * 3),
    (9, *[random_text("same id", 30)] * 5),
    (None, *[random_text("no id", 100_000)] * 5),
]


def _make_documents(spark, rows):
    docs_df = documents(spark, rows).withColumns(
        {name: lit(name) for name in EXTRA_COLUMNS}
    )
    return docs_df.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text")}
    )


def _expected_full_rows(rows) -> list[tuple]:
    return sorted_tuples(
        (
            doc_id,
            text,
            *CLASHING_COLUMNS,
            *EXTRA_COLUMNS,
            None,
            None if text is None else len(text),
        )
        for doc_id, text in rows
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    stage_outputs = []

    def store_spy(df, label):
        stage_outputs.append(store(df, label))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "store", store_spy)
    docs_df = _make_documents(spark, [row[:2] for row in EXAMPLE_CASES])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()

    for text_index, stage_df in enumerate(stage_outputs[:-1], 2):
        expected_rows = [
            (row[0], row[text_index]) for row in EXAMPLE_CASES if len(row) > text_index
        ]
        assert stage_df.dtypes == docs_df.dtypes
        assert sorted_tuples(stage_df.collect()) == _expected_full_rows(expected_rows)

    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    expected_tokens = [
        (doc_id, [*tokenizer.encode(text).ids, 1]) for doc_id, text in expected_rows
    ]
    assert sorted_tuples(
        (chunk.doc_id, chunk.start, np.frombuffer(chunk.ids, "<u4").tolist())
        for chunk in chunks
    ) == sorted_tuples(
        (doc_id, start, ids[start : start + 2048])
        for doc_id, ids in expected_tokens
        for start in range(0, len(ids), 2048)
    )


@pytest.mark.parametrize("name", ["line_dedup", "minhash_dedup", "secret_scan"])
def test_downstream_stages_leave_edge_case_texts_unchanged(spark, name):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, _make_documents(spark, rows), ""
    )
    assert sorted_tuples(result_df.collect()) == _expected_full_rows(rows)


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    _make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/pieces"])
    assert spark.read.parquet(f"{tmp_path}/pieces").collect() == []
