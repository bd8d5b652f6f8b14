"""Merge the update feed into the stored case and country tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct, trunc, when

from casetrends.functions.dates import date_literal, week_start
from casetrends.operators.cleaning import DEFAULT_RULES, CleaningRules
from casetrends.operators.snapshots import distinct_dates
from casetrends.operators.updates import (
    dropped_updates,
    get_valid_updates,
    winning_updates,
)
from casetrends.reports import countries
from casetrends.reports.locations import preaggregate_hot_locations, location_totals
from casetrends.schema import (
    CHANGE_COLUMNS,
    COUNT_COLUMNS,
    LOCATION_KEY,
    LOCATION_DATE_KEY,
    TABLE_SCHEMAS,
)
from casetrends.sources.layered import LayeredTable
from casetrends.sources.versioned import VersionedTable
from casetrends.workspace import materialize

_COUNTRY_METRIC_COLUMNS = (*COUNT_COLUMNS, *CHANGE_COLUMNS.values())


def case_table(spark: SparkSession, store_dir: str) -> LayeredTable:
    """Return the case table, with files organised by week.

    It has one row per location and date, along with the last update applied to that row.
    """
    schema = (
        "country string, province string, date date, confirmed bigint, deaths bigint, "
        "recovered bigint, active bigint, update_id bigint, issued_at timestamp_ntz"
    )
    week = week_start(col("date"))
    return LayeredTable(
        spark, f"{store_dir}/cases", schema, LOCATION_DATE_KEY, winning_updates, week
    )


def rejected_updates_table(spark: SparkSession, store_dir: str) -> LayeredTable:
    """Return the table of deduplicated rejected updates and their rejection reasons."""
    schema = f"{TABLE_SCHEMAS['case_updates']}, reason string"
    path = f"{store_dir}/dropped_updates"
    return LayeredTable(spark, path, schema, ["update_id"], lambda df: df.distinct())


def country_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    """Return the table of totals and daily changes by country and date, partitioned by month."""
    metric_fields = ", ".join(f"{name} bigint" for name in _COUNTRY_METRIC_COLUMNS)
    schema = f"country string, date date, {metric_fields}"
    month = trunc("date", "month")
    return VersionedTable(spark, f"{store_dir}/countries", schema, month)


def init_case_table(cases_df: DataFrame, store_dir: str) -> None:
    """Create the case table from cleaned rows if it does not exist."""
    table = case_table(cases_df.sparkSession, store_dir)
    if not table.exists():
        null_update_columns = {
            "update_id": lit(None).cast("bigint"),
            "issued_at": lit(None).cast("timestamp_ntz"),
        }
        # Use a single shuffle for both the aggregation and clustering the output files by week.
        partitioned_df = preaggregate_hot_locations(cases_df).repartitionByRange(
            "date", *LOCATION_KEY
        )
        table.append(
            location_totals(partitioned_df).withColumns(null_update_columns),
            clustered=True,
        )


def merge_updates(
    feed_df: DataFrame, store_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Merge a batch of updates into the case table and return the stored table.

    Conflicts with existing rows are resolved by issue time, so batches can be replayed or arrive
    out of order. Only the batch's latest valid update per key is written; these are merged on read
    with the existing rows until the table is compacted.
    """
    spark = feed_df.sparkSession
    rejected_updates_table(spark, store_dir).append(dropped_updates(feed_df, rules))
    table = case_table(spark, store_dir)
    table.append(winning_updates(get_valid_updates(feed_df, rules)))
    return table.read().drop("issued_at")


def init_country_table(cases_df: DataFrame, store_dir: str) -> None:
    """Create the country table from cleaned rows if it does not exist."""
    table = country_table(cases_df.sparkSession, store_dir)
    if not table.exists():
        table.upsert(
            countries.country_daily(countries.country_totals(cases_df)),
            ["country", "date"],
        )


def refresh_country_table(
    merged_df: DataFrame, updates_df: DataFrame, store_dir: str
) -> DataFrame:
    """Refresh the country table from ``merged_df``, the location rows with ``updates_df`` applied.

    Only the country and date keys in the updates are re-aggregated; daily changes for subsequent
    dates are recomputed from the stored totals. Totals are overwritten rather than incremented, so
    the refresh is idempotent. Return the stored table with a ``change`` column giving each row's
    change type in this refresh.
    """
    table = country_table(merged_df.sparkSession, store_dir)
    before_df = table.read()
    # Small enough to broadcast: at most one row per country and date.
    keys_df = materialize(updates_df.select("country", "date").distinct())
    date_filter = col("date").isin(
        [date_literal(day) for day in distinct_dates(keys_df)]
    )
    affected_df = merged_df.filter(date_filter).join(
        broadcast(keys_df), keys_df.columns, "left_semi"
    )
    recomputed_df = countries.totals_with_known_country(
        countries.country_totals(affected_df)
    )
    unaffected_df = before_df.join(broadcast(keys_df), keys_df.columns, "left_anti")
    totals_df = countries.totals_with_known_country(unaffected_df).unionByName(
        recomputed_df
    )

    diff_df = _with_change_type(countries.country_daily(totals_df), before_df)
    table.upsert(
        diff_df.filter("change != 'unchanged'").drop("change"), ["country", "date"]
    )
    return _with_change_type(table.read(), before_df)


def apply_feed(
    feed_df: DataFrame, store_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Merge a batch of updates into the case table, then refresh and return the country table."""
    merged_df = merge_updates(feed_df, store_dir, rules)
    return refresh_country_table(
        merged_df, get_valid_updates(feed_df, rules), store_dir
    )


def _with_change_type(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    """Label each country row as ``inserted``, ``updated`` or ``unchanged``."""
    metrics = struct(*_COUNTRY_METRIC_COLUMNS)
    previous_metrics_df = before_df.select("country", "date", metrics.alias("earlier"))
    change_type = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") != metrics, "updated")
        .otherwise("unchanged")
    )
    joined_df = after_df.join(previous_metrics_df, ["country", "date"], "left")
    return joined_df.select(*after_df.columns, change_type.alias("change"))
