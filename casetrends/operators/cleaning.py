"""Clean case rows. These transformations never shuffle, and other columns pass through."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, contains, expr, lit, when

from casetrends.functions.counts import truncate_count
from casetrends.schema import COUNT_COLUMNS


@dataclass(frozen=True)
class CleaningRules:
    """Case-sensitive substrings that identify cruise ships, and country name aliases."""

    ship_provinces: tuple[str, ...] = ("Grand Princess", "Diamond Princess")
    ship_countries: tuple[str, ...] = ("Diamond Princess", "MS Zaandam")
    country_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"Mainland China": "China"}
    )


DEFAULT_RULES = CleaningRules()


def with_integer_counts(reports_df: DataFrame) -> DataFrame:
    """Convert the floating-point ``recovered`` column of loaded reports to an integer or null."""
    return reports_df.withColumn("recovered", truncate_count(col("recovered")))


def is_ship(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return a predicate matching cruise ship rows. It is never null, so it is safe to negate."""
    is_match = lit(False)
    for col_name, ships in (
        ("province", rules.ship_provinces),
        ("country", rules.ship_countries),
    ):
        for ship in ships:
            is_match |= contains(col_name, lit(ship))
    return coalesce(is_match, lit(False))


def rejection_reason(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return why a row is excluded from the location series, or null if valid. Needs ``date``."""
    return (
        when(is_ship(rules), "ship")
        .when(col("date").isNull(), "undated")
        .when(col("country").isNull(), "no_country")
    )


def filter_ship_rows(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return only the cruise ship rows, unchanged."""
    return df.filter(is_ship(rules))


def exclude_ships(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop the cruise ship rows. This is the complement of :func:`filter_ship_rows`."""
    return df.filter(~is_ship(rules))


def with_active(df: DataFrame) -> DataFrame:
    """Add ``active``: confirmed minus deaths and recovered, or null if any count is null."""
    return df.withColumn("active", expr("confirmed - deaths - recovered"))


def normalize_country(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Resolve country aliases by exact match, leaving other names unchanged."""
    if not rules.country_aliases:
        return df
    return df.replace(dict(rules.country_aliases), subset=["country"])


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill null provinces with an empty string and null counts with 0."""
    return df.fillna(
        {"province": "", **{name: 0 for name in COUNT_COLUMNS if name in df.columns}}
    )


def standardize(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Derive ``active``, resolve country aliases and fill nulls.

    Nulls are filled last: a row with a missing count has no known active cases and gets 0, not the
    difference of the other two counts.
    """
    return fill_missing(normalize_country(with_active(df), rules))


def clean(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop cruise ship rows and standardize the rest for the country and province reports."""
    return standardize(exclude_ships(df, rules), rules)
