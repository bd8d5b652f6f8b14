"""Reconcile the population table and its overrides with the reporting countries."""

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    levenshtein,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    when,
)

# Number of candidate names that a task compares with a country at a time.
NAMES_PER_CHUNK = 1000


def reporting_countries(totals: DataFrame) -> DataFrame:
    """Return each country in a daily table with its latest report date."""
    valid_df = totals.filter("country IS NOT NULL")
    return valid_df.groupBy("country").agg(F.max("date").alias("last_date"))


def population_coverage(
    totals: DataFrame, population_df: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return the population match status of every country that appears in any of the inputs."""
    population_df = population_df.selectExpr(
        "country", "population AS listed_population"
    )
    overrides = overrides.selectExpr("country", "population AS override_population")
    status = (
        when(col("last_date").isNull(), "unused")
        .when(col("override_population").isNotNull(), "overridden")
        .when(col("listed_population").isNotNull(), "matched")
        .otherwise("missing")
    )
    return (
        reporting_countries(totals)
        .join(population_df, "country", "full")
        .join(overrides, "country", "full")
        .withColumn("status", status)
    )


def population_name_suggestions(
    totals: DataFrame,
    population_df: DataFrame,
    k: int = 3,
    names_per_page: int = NAMES_PER_CHUNK,
) -> DataFrame:
    """Suggest the ``k`` closest population table names for each unmatched country.

    Uses Levenshtein distance, ignoring surrounding spaces and ASCII case. Candidates are split
    into chunks of bounded size, and only the top ``k`` per country and chunk are kept, so the
    full cross join is never materialized as rows.
    """
    n_chunks = max(1, math.ceil(population_df.count() / names_per_page))
    candidate = struct(
        _normalize_name("country").alias("text"), "country", "population"
    )
    chunks = population_df.groupBy(
        pmod(F.hash("country"), lit(n_chunks)).alias("page")
    ).agg(collect_list(candidate).alias("entries"))
    unmatched = (
        reporting_countries(totals)
        .join(population_df.select("country"), "country", "left_anti")
        .select("country", _normalize_name("country").alias("text"))
        .withColumn("page", explode(sequence(lit(0), lit(n_chunks - 1))))
    )

    def score_candidate(candidate: Column) -> Column:
        return struct(
            levenshtein("text", candidate.text).alias("distance"),
            candidate.country.alias("listed_country"),
            candidate.population.alias("population"),
        )

    top_k_per_chunk = F.slice(sort_array(transform("entries", score_candidate)), 1, k)
    rank_window = Window.partitionBy("country").orderBy("distance", "listed_country")
    return (
        unmatched.join(chunks, "page")
        .select("country", inline(top_k_per_chunk))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("country", "rank", "listed_country", "distance", "population")
    )


def _normalize_name(column: str) -> Column:
    return translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
