"""Manually maintained reference data, used when the corresponding input tables are not provided."""

from pyspark.sql import DataFrame, SparkSession

from casetrends.schema import TABLE_SCHEMAS
from casetrends.sources.tables import literal_table

# 2020 populations of countries whose names differ between the case files and the population list.
POPULATION_OVERRIDES = (
    ("Burma", 54409800),
    ("Congo (Brazzaville)", 5518087),
    ("Congo (Kinshasa)", 89561403),
    ("Cote d'Ivoire", 26378274),
    ("Czechia", 10708981),
    ("Kosovo", 1793000),
    ("Saint Kitts and Nevis", 53109),
    ("Saint Vincent and the Grenadines", 110854),
    ("Taiwan*", 23806638),
    ("US", 330541757),
    ("West Bank and Gaza", 4543126),
)

# Past epidemics: name, start year, end year, confirmed cases and deaths.
PAST_EPIDEMICS = (
    ("SARS", 2003, 2004, 8096, 774),
    ("EBOLA", 2014, 2016, 28646, 11323),
    ("MERS", 2012, 2017, 2494, 858),
    ("H1N1", 2009, 2010, 6724149, 19654),
)


def default_overrides(spark: SparkSession) -> DataFrame:
    """Return :data:`POPULATION_OVERRIDES` as a DataFrame."""
    return literal_table(
        spark, POPULATION_OVERRIDES, TABLE_SCHEMAS["population_overrides"]
    )


def default_epidemics(spark: SparkSession) -> DataFrame:
    """Return :data:`PAST_EPIDEMICS` as a DataFrame."""
    return literal_table(spark, PAST_EPIDEMICS, TABLE_SCHEMAS["past_epidemics"])
