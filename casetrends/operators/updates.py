"""Validate, deduplicate and upsert feed updates. Each holds full totals for a location and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, lit, row_number, struct

from casetrends.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean,
    rejection_reason,
    with_integer_counts,
)
from casetrends.operators.dating import filter_valid_dates, with_date
from casetrends.operators.key_filter import split_by_keys
from casetrends.schema import COUNT_COLUMNS, LOCATION_DATE_KEY
from casetrends.workspace import materialize

# Sort columns that determine the latest update for a location and date.
ISSUE_ORDER = ("issued_at", "update_id")


def get_valid_updates(
    feed: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned updates with a country and a valid date, including redelivered duplicates."""
    cleaned = filter_valid_dates(clean(with_integer_counts(feed), rules)).filter(
        "country IS NOT NULL"
    )
    return cleaned.select(*LOCATION_DATE_KEY, *COUNT_COLUMNS, *ISSUE_ORDER)


def dropped_updates(feed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct rejected updates with their raw values and a rejection ``reason``."""
    return (
        with_date(feed.withColumn("delivered", struct("*")))
        .select("delivered.*", rejection_reason(rules).alias("reason"))
        .filter("reason IS NOT NULL")
        .distinct()
    )


def winning_updates(
    updates: DataFrame, keys: Sequence[str] = LOCATION_DATE_KEY
) -> DataFrame:
    """Deduplicate to the latest issued row per key, treating a null ``issued_at`` as oldest.

    Spark keeps one row per key and input partition before the shuffle, so hot keys are cheap.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, ISSUE_ORDER))
    return (
        updates.withColumn("age", row_number().over(window))
        .filter("age = 1")
        .drop("age")
    )


def apply_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into cleaned cases, replacing all rows for their location and date.

    Regardless of the number of updates, only case rows that may match one are shuffled.
    """
    columns = [*LOCATION_DATE_KEY, *COUNT_COLUMNS]
    latest_updates = materialize(winning_updates(updates).select(*columns))
    keys = latest_updates.select(*LOCATION_DATE_KEY)
    candidates, unaffected = split_by_keys(
        filter_valid_dates(cases).select(*columns), keys
    )
    # Use a left join because Spark may push an anti join below the split and run it on all rows.
    joined = candidates.join(
        keys.withColumn("replaced", lit(True)), keys.columns, "left"
    )
    unmatched = joined.filter("replaced IS NULL").select(*columns)
    return unaffected.unionByName(unmatched).unionByName(latest_updates)
