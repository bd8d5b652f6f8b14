"""Tests for the quality classifier: held-out accuracy, edge cases and solver convergence."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casetrends.llm import queries
from casetrends.llm.linear_svm import fit_sigmoid, fit_svm, sigmoid
from casetrends.llm.quality_classifier import score, train
from casetrends.sources.tables import literal_table
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    sorted_tuples,
    edge_case_documents,
    random_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def _is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def scores(spark, medium_dir) -> list:
    return sorted(queries.quality_scores(spark, medium_dir).collect())


def test_held_out_recall_is_high_for_both_classes(scores, medium_dir):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["quality"], strict=True))
    assert len(scores) == pq.read_metadata(f"{medium_dir}/documents.parquet").num_rows
    for row in scores:
        assert (row.held_out, row.predicted) == (
            _is_held_out(row.doc_id),
            row.score >= 0.3,
        )
    for label in (0, 1):
        class_rows = [
            row
            for row in scores
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, scores, medium_dir, tmp_path):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    flipped_labels = [
        row | {"quality": row["quality"] ^ _is_held_out(row["doc_id"])}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts.sort_by("text"), tmp_path / "documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scores


def test_handles_edge_case_rows_and_labels_with_small_training_sample(spark):
    texts = [random_text(n, 40) + " buy cheap pills now" * (n % 2) for n in range(200)]
    rows = [*enumerate(texts), *edge_case_documents()]
    labels = [(n, 1 - n % 2) for n in range(150)]
    labels += [
        (None, 0),
        (150, None),
        (151, 7),
        (0, 1),
        (0, 0),
        (152, 0),
        (152, 1),
        (10_000, 1),
    ]
    docs_df = documents(spark, rows)
    model = train(docs_df, literal_table(spark, labels, LABELS_SCHEMA), max_fit_rows=60)
    actual = score(docs_df, model).collect()

    assert sorted_tuples(row[:-1] for row in actual) == sorted_tuples(
        (*row, *CLASHING_COLUMNS) for row in rows
    )
    score_by_text = {row.text: row.score for row in actual}
    assert all(0 <= value <= 1 for value in score_by_text.values())
    assert score_by_text[None] == score_by_text[""]
    assert [score_by_text[text] > 0.5 for text in texts] == [
        n % 2 == 0 for n in range(200)
    ]


@pytest.mark.parametrize("labels, share", [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_falls_back_to_smoothed_prior_when_class_is_missing(spark, labels, share):
    docs_df = documents(spark, enumerate(["one text", "another", None]))
    model = train(docs_df, literal_table(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in score(docs_df, model).collect()] == pytest.approx(
        [share] * 3
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        score(
            docs_df, train(docs_df, literal_table(spark, [(0, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("cost, weights", [(10, [1, -0.5]), (0.1, [0.2, -0.2])])
def test_coordinate_descent_converges_to_soft_margin_optimum(cost, weights):
    points = [[1.0, 0.0], [5.0, 0.0], [0.0, 2.0]]
    rows = [(np.arange(2), np.array(point)) for point in points]
    assert fit_svm(rows, np.array([1, 1, -1]), 2, cost) == pytest.approx(
        weights, abs=0.02
    )


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(5)
    margins = rng.normal(size=20_000)
    labels = np.where(rng.random(len(margins)) < sigmoid(3 * margins - 1), 1, -1)
    assert fit_sigmoid(margins, labels) == pytest.approx((3, -1), abs=0.15)
