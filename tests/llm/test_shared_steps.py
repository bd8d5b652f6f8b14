"""Tests for distributed connected components and prefix sums."""

import itertools
import random

from pyspark.sql.functions import col

from casetrends.llm.components import connected_components
from casetrends.llm.frames import with_prefix_sum
from casetrends.sources.tables import literal_table
from tests.llm.corpus import component_min_ids


def test_connected_components_with_local_merge_limited_to_one_edge(spark, monkeypatch):
    monkeypatch.setattr("casetrends.llm.components.LOCAL_LINKS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    rng = random.Random(12)
    edges = [
        *itertools.pairwise(rng.sample(range(40), 40)),
        *((79, leaf) for leaf in range(40, 79)),
        *((rng.randrange(80, 140), rng.randrange(80, 140)) for _ in range(40)),
        (140, 140),
    ]
    actual = connected_components(
        literal_table(session, edges, "a bigint, b bigint")
    ).collect()
    expected = enumerate(component_min_ids(range(141), edges))
    assert sorted(actual) == [
        (node, min_id) for node, min_id in expected if node != min_id
    ]


def test_prefix_sum_accumulates_across_blocks_within_group(spark):
    rng = random.Random(13)
    rows = [(n % 3 > 0, rng.randrange(-(2**63), 2**63), n) for n in range(300)]
    df = literal_table(spark, rows, "side boolean, key bigint, weight bigint")
    actual = with_prefix_sum(df, ["side"], "key", col("weight")).collect()
    assert sorted(actual) == sorted(
        (
            *row,
            sum(
                weight for side, key, weight in rows if side == row[0] and key < row[1]
            ),
        )
        for row in rows
    )
