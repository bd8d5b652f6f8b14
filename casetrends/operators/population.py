"""Join population data to country totals.

The joins have no hints. Spark broadcasts the lookup table if its file size is small enough, and
falls back to a shuffle join otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casetrends.functions.ratios import per_million


def build_population_lookup(population: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return one ``population`` per ``country``, giving manual overrides precedence."""
    override_df = overrides.select("country", "population")
    base_df = population.select("country", "population").join(
        override_df, "country", "left_anti"
    )
    return override_df.unionByName(base_df)


def with_population(totals: DataFrame, population: DataFrame) -> DataFrame:
    """Add ``population`` and ``cases_per_million`` by exact country name; null if unmatched."""
    return totals.join(
        population.select("country", "population"), "country", "left"
    ).withColumn("cases_per_million", per_million(col("confirmed"), col("population")))
