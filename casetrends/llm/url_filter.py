"""URL classification by explicit rules, falling back to a tree of path templates learnt per host.

Uses only native DataFrame operations; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    least,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from casetrends.llm.frames import skew_join, store
from casetrends.llm.urls import url_host, url_path

# Paths never contain ``#`` or ``?``, so these wildcards cannot collide with a literal segment.
NUMBER, ANY = "#", "?"
_VARIABLE_PATTERN = r"(?i)\b[0-9a-f]{8}(-?[0-9a-f]{4}){2}[0-9a-f-]*+\b|[0-9]+"
# Scripts, styles, comments and tags (to end of input if unclosed), and entities except ``&amp;``.
_MARKUP_PATTERN = (
    r"(?is)<((script|style)\b.*?(</\2>|\z)|!--.*?(-->|\z)|[^>]*+>?)|&(?!amp;)#?\w{1,8};"
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for inferring and scoring path templates.

    A branch with fewer than ``min_pages`` pages becomes a wildcard. A branch with at least
    ``min_labels`` labelled pages is similar to its siblings if its bad-page rate is within
    ``max_z`` standard errors of theirs. A template's ``purity`` is its bad-page rate, smoothed with
    ``prior_pages`` pseudo-counts at rate ``prior_purity``. Segments beyond ``max_depth`` are
    treated as part of the last segment.
    """

    max_depth: int = 6
    min_pages: int = 5
    min_labels: int = 5
    max_z: float = 2.58
    prior_pages: float = 3.0
    prior_purity: float = 0.2
    block_purity: float = 0.8


DEFAULT_TREE_CONFIG = TemplateTreeConfig()


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    config: TemplateTreeConfig = DEFAULT_TREE_CONFIG,
) -> DataFrame:
    """Classify each page's URL as ``allow`` or ``block``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.
    The longest matching rule sets the verdict; ties go to the first rule. If none matches, ``rule``
    is null and the URL is blocked if its template's purity is at least ``config.block_purity``.
    ``is_bad`` is the page label, and is null for unlabelled pages.

    Null and malformed URLs have an empty host and path, and are scored as one group. Rows with null
    or duplicate ids are still counted. Other columns are ignored.
    """
    path = url_path(col("url"))
    masked_path = regexp_replace(substr(path, lit(2)), _VARIABLE_PATTERN, NUMBER)
    shape = split(masked_path, "/", config.max_depth)
    parsed = pages.select("page_id", url_host(col("url")), path, shape, is_bad)
    parsed = store(parsed.toDF("page_id", "host", "path", "shape", "is_bad"), "urls")

    rule = _longest_matching_rule(rules)
    template_verdict = when(col("purity") >= config.block_purity, "block").otherwise(
        "allow"
    )
    return skew_join(
        parsed, _infer_templates(parsed, config), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], template_verdict).alias("verdict"),
        concat(lit("/"), array_join("template", "/")).alias("template"),
        "purity",
    )


def is_junk_page(
    html: Column, min_words: int = 10, max_symbols_per_word: float = 0.25
) -> Column:
    """Flag pages whose visible text has too few words or too high a symbol-to-word ratio.

    Intended as a weak label for unlabelled crawls. Returns null if ``html`` is null.
    """
    text = replace(regexp_replace(html, _MARKUP_PATTERN, " "), lit("&amp;"), lit("&"))
    n_words = regexp_count(text, lit(r"\p{L}+"))
    n_symbols = regexp_count(text, lit(r"[#*$%&|!]"))
    return least(n_words - min_words, n_words * max_symbols_per_word - n_symbols) < 0


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    result = when(lit(False), lit(None).cast("struct<name: string, verdict: string>"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        fields = lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias(
            "verdict"
        )
        result = result.when(
            host_matches & col("path").startswith(rule.path), struct(*fields)
        )
    return result


def _infer_templates(parsed: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Infer the ``template`` and ``purity`` of each host's path shapes, merging nodes top-down."""
    shapes = parsed.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    shapes = store(shapes.withColumn("template", col("shape")), "path-shapes")
    for level in range(shapes.agg(F.max(size("shape"))).first()[0] or 0):
        shapes = store(_merge_branches(shapes, level, config), "path-templates")

    smoothed_bad = F.sum("bad") + config.prior_pages * config.prior_purity
    purity = try_divide(smoothed_bad, F.sum("labelled") + config.prior_pages)
    purity_df = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    return skew_join(
        shapes.select("host", "shape", "template"), purity_df, ["host", "template"]
    )


def _merge_branches(
    shapes: DataFrame, level: int, config: TemplateTreeConfig
) -> DataFrame:
    """Merge the rare or statistically similar children of each node at ``level`` into a wildcard.

    This also merges their subtrees, which are aggregated together at the next level.
    """
    node_keys = ["host", "parent"]
    keyed_df = shapes.withColumns(
        {"parent": F.slice("template", 1, level), "segment": get("template", level)}
    )
    children = keyed_df.filter(col("segment").isNotNull()).groupBy(
        *node_keys, "segment"
    )
    children = children.agg(
        *(F.sum(name).alias(name) for name in ("pages", "labelled", "bad"))
    )
    totals = children.groupBy(*node_keys).agg(
        F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad")
    )
    merged_branches = (
        skew_join(children, totals, node_keys)
        .filter((col("pages") < config.min_pages) | _is_similar_to_siblings(config))
        .select(*node_keys, "segment", lit(True).alias("is_merged"))
    )

    def apply_wildcard(segment: Column, depth: Column) -> Column:
        return when(col("is_merged") & (depth == level), ANY).otherwise(segment)

    flagged_df = skew_join(keyed_df, merged_branches, [*node_keys, "segment"], "left")
    template = transform("template", apply_wildcard)
    return flagged_df.withColumn("template", template).select(shapes.columns)


def _is_similar_to_siblings(config: TemplateTreeConfig) -> Column:
    """Compare a branch's bad-page rate with its combined siblings' by a two-proportion z-test."""
    n_branch = col("labelled")
    n_siblings = col("all_labelled") - col("labelled")
    pooled_rate = col("all_bad") / col("all_labelled")
    rate_diff = col("bad") / n_branch - (col("all_bad") - col("bad")) / n_siblings
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_siblings))
    has_enough_labels = least(n_branch, n_siblings) >= max(config.min_labels, 1)
    return when(
        has_enough_labels, F.abs(rate_diff) <= config.max_z * std_error
    ).otherwise(False)
