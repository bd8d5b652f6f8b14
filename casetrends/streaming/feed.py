"""Streaming jobs over the update feed.

Their state grows with the feed and can never be evicted, so it is stored in tables instead of
executor memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    expr,
    get,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from casetrends.functions.dates import hour_start
from casetrends.operators.cleaning import DEFAULT_RULES, CleaningRules
from casetrends.operators.dating import with_date
from casetrends.operators.updates import ISSUE_ORDER, get_valid_updates, winning_updates
from casetrends.schema import COUNT_COLUMNS, LOCATION_KEY
from casetrends.sources.layered import LayeredTable
from casetrends.sources.tables import read_paths
from casetrends.sources.versioned import VersionedTable
from casetrends.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start,
    stream_table,
)
from casetrends.workspace import materialize


def latest_table(spark: SparkSession, output_dir: str) -> LayeredTable:
    """Return the output table of :func:`stream_location_latest`, with one row per location.

    ``last_days`` holds the latest update for each of the location's two most recent dates. Earlier
    dates can no longer affect the result, so later merges need no other state.
    """
    counts_ddl = "confirmed bigint, deaths bigint, recovered bigint, active bigint"
    schema = (
        f"country string, province string, date date, update_id bigint, {counts_ddl}, "
        "previous_date date, new_cases bigint, "
        f"last_days array<struct<date date, {counts_ddl}, issued_at timestamp_ntz, update_id bigint>>"
    )

    def merge_versions(df: DataFrame) -> DataFrame:
        return _get_latest_two_days(df.select(*LOCATION_KEY, inline("last_days")))

    return LayeredTable(
        spark, f"{output_dir}/locations", schema, LOCATION_KEY, merge_versions
    )


def stream_location_latest(
    spark: SparkSession,
    feed: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain each location's latest totals and daily change from the updates at ``feed``."""
    updates_df = get_valid_updates(
        stream_table(spark, feed, "case_updates", pace), rules
    )
    table = latest_table(spark, output_dir)
    return start(
        updates_df,
        lambda batch_df, _: table.append(_get_latest_two_days(batch_df)),
        table.path,
        pace,
    )


def _get_latest_two_days(updates_df: DataFrame) -> DataFrame:
    # Deduplication leaves one update per date, so a location's list is bounded by the date range.
    days = sort_array(
        collect_list(struct("date", *COUNT_COLUMNS, *ISSUE_ORDER)), asc=False
    )
    return (
        winning_updates(updates_df)
        .groupBy(*LOCATION_KEY)
        .agg(F.slice(days, 1, 2).alias("last_days"))
        .withColumns({"newest": get("last_days", 0), "previous": get("last_days", 1)})
        .selectExpr(
            *LOCATION_KEY,
            "newest.*",
            "previous.date AS previous_date",
            "greatest(newest.confirmed - previous.confirmed, 0) AS new_cases",
            "last_days",
        )
    )


def hourly_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the output table of :func:`stream_update_windows`, keyed by clock hour and country."""
    schema = (
        "hour_start timestamp_ntz, country string, n_updates bigint, n_undated bigint, "
        "n_backdated bigint"
    )
    partition_date = col("hour_start").cast("date")
    return VersionedTable(spark, f"{output_dir}/hours", schema, partition_date)


def stream_update_windows(
    spark: SparkSession,
    feed: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    backdated_days: int = 7,
) -> StreamingQuery:
    """Count the distinct, undated and backdated updates per issue hour and raw country name.

    Each batch is appended to an update log partitioned by hour, and only the affected partitions
    are re-aggregated. A redelivered update keeps its issue time, so however late it arrives, it
    lands in the same partition as the original and is deduplicated. So are replayed batches.
    """
    lag_days = datediff(col("issued_at").cast("date"), "date")
    updates_df = with_date(stream_table(spark, feed, "case_updates", pace)).select(
        "update_id",
        hour_start(col("issued_at")).alias("hour_start"),
        "country",
        col("date").isNull().alias("is_undated"),
        (lag_days > backdated_days).alias("is_backdated"),
        expr("unix_date(date(issued_at)) * 24 + hour(issued_at) AS hour"),
    )
    table = hourly_table(spark, output_dir)
    log_path = f"{output_dir}/seen_updates"

    def upsert_hourly_counts(batch_df: DataFrame, _: int) -> None:
        deduped_df = materialize(batch_df.distinct().hint("rebalance", "hour"))
        deduped_df.write.partitionBy("hour").parquet(log_path, mode="append")
        # Safe to collect to the driver: there are at most 24 values per issue date.
        affected_hours = deduped_df.agg(collect_set("hour")).first()[0]
        partition_paths = [f"{log_path}/hour={hour}" for hour in affected_hours]
        counts_df = (
            read_paths(spark, partition_paths, batch_df.drop("hour").schema.toDDL())
            .distinct()
            .groupBy("hour_start", "country")
            .agg(
                count("*").alias("n_updates"),
                count_if("is_undated").alias("n_undated"),
                count_if("is_backdated").alias("n_backdated"),
            )
        )
        table.upsert(counts_df, ["hour_start", "country"])

    return start(updates_df, upsert_hourly_counts, table.path, pace)
