"""Find near-duplicate documents using one-permutation MinHash, LSH banding and star graphs.

1. Documents with the same shingle set are deduplicated into one node.
2. Nodes whose signatures match in a band share a bucket.
3. Each member of a bucket is compared only with the bucket's hub, using full shingle sets.
4. Members left in different components may still be similar to each other, so
   :mod:`casetrends.llm.bucket_rest` resolves those pairs exactly.

The resulting components match those of an all-pairs comparison within every bucket. With the
default bands, a pair with similarity 0.8 has about a 1 in 30,000 chance of sharing no bucket.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
)

from casetrends.llm.bucket_rest import is_similar, find_remaining_edges
from casetrends.llm.components import connected_components, with_component
from casetrends.llm.frames import skew_join, document_key, unique_column_name, store
from casetrends.llm.shingles import shingle_set, sketch
from casetrends.workspace import broadcast_if_small


@dataclass(frozen=True)
class MinHashConfig:
    """Shingle size in words, Jaccard similarity threshold in percent and LSH banding parameters."""

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 26
    band_size: int = 5


DEFAULT_MINHASH_CONFIG = MinHashConfig()


def near_duplicates(
    docs: DataFrame, config: MinHashConfig = DEFAULT_MINHASH_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if that is
    the row's own id. A text that is null or has no words matches nothing. Rows that share an id are
    each compared by their own text. A null id is the smallest only if the component has no other
    id. Texts are not truncated, and other columns are ignored.
    """
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = DEFAULT_MINHASH_CONFIG
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id and preserving all columns."""
    duplicate_keys = store(
        _assign_components(docs, config)
        .groupBy("key", "is_first")
        .count()
        .filter("NOT is_first OR count > 1"),
        "copies",
    )
    key_col = unique_column_name(docs, "key")
    keyed = docs.withColumn(key_col, document_key())

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        lookup = broadcast_if_small(keys.select("key"))
        return keyed.join(lookup, keyed[key_col] == lookup["key"], how)

    deduplicated = filter_by_keys(
        duplicate_keys.filter("is_first"), "left_semi"
    ).dropDuplicates([key_col])
    return filter_by_keys(duplicate_keys, "left_anti").union(deduplicated).drop(key_col)


def _assign_components(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    sketch_col = sketch(
        col("text"), config.shingle_words, config.n_bands, config.band_size
    )
    sketches = docs.select(
        "doc_id", document_key().alias("key"), sketch_col.alias("sketch")
    )
    sketches = store(sketches.select("doc_id", "key", "sketch.*"), "sketches")
    nodes = store(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id"), F.min("key"), first("buckets"))
        .toDF("digest", "doc_id", "key", "buckets")
        .withColumn("node", monotonically_increasing_id()),
        "nodes",
    )

    labelled = with_component(
        nodes.drop("buckets"), _find_components(docs, nodes, config)
    )
    representatives = labelled.groupBy("component").agg(
        F.min("doc_id").alias("least_id"), F.min("key").alias("least_key")
    )
    assignments = skew_join(
        labelled.select("digest", "component"), representatives, "component"
    )
    return skew_join(sketches, assignments, "digest", "left").select(
        "doc_id",
        "key",
        col("size").alias("n_shingles"),
        coalesce("least_id", "doc_id").alias("component_id"),
        (coalesce("least_key", "key") == col("key")).alias("is_first"),
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    star_edges = _build_star_edges(nodes)
    shingle_sets = _build_candidate_shingle_sets(
        docs, nodes, star_edges, config.shingle_words
    )
    is_match = is_similar(
        size(array_intersect("shingles", "hub_shingles")).cast("bigint"),
        size("shingles").cast("bigint") + size("hub_shingles"),
        config.min_percent,
    )
    hubs = shingle_sets.filter("is_hub").selectExpr(
        "node AS hub", "shingles AS hub_shingles"
    )
    candidate_edges = shingle_sets.select(
        "node", "shingles", explode("hubs").alias("hub")
    )
    verified_edges = candidate_edges.join(hubs, "hub").filter(is_match)
    components = connected_components(verified_edges.select("node", "hub"))

    members = with_component(star_edges.select("bucket", "node"), components)
    extra_edges = find_remaining_edges(
        members, shingle_sets.select("node", "shingles"), config.min_percent
    )
    extra_edges = store(extra_edges, "further-links")
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges))
    )


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Pair each ``bucket``'s ``hub`` with every other ``node`` in the bucket.

    The hub is the member with the most collisions across all bands. Among edited copies, that is
    the one closest to the original and usually the same in every band, so the edges coincide.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    n_collisions = F.sum(col("count") - 1).over(Window.partitionBy("node"))
    members = skew_join(node_buckets, shared_buckets, "bucket").withColumn(
        "companions", n_collisions
    )
    members = store(members.drop("count"), "bucket-members")
    hubs = members.groupBy("bucket").agg(
        F.max(struct("companions", "node")).node.alias("hub")
    )
    return store(
        skew_join(members, hubs, "bucket").filter("node != hub").drop("companions"),
        "spokes",
    )


def _build_candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, star_edges: DataFrame, n_words: int
) -> DataFrame:
    """Return the full ``shingles``, ``hubs`` and ``is_hub`` flag of each ``node`` with an edge.

    Shingle sets for other documents are never materialized.
    """
    endpoints = star_edges.select("node", "hub").union(
        star_edges.selectExpr("hub", "NULL")
    )
    roles = endpoints.groupBy("node").agg(
        collect_set("hub").alias("hubs"), bool_or(isnull("hub")).alias("is_hub")
    )
    candidates = store(nodes.select("key", "node").join(roles, "node"), "candidates")
    texts = docs.select(document_key().alias("key"), "text").join(
        broadcast_if_small(candidates), "key"
    )
    shingles = shingle_set(col("text"), n_words).alias("shingles")
    return store(
        texts.dropDuplicates(["node"]).select(*roles.columns, shingles), "shingle-sets"
    )
