"""World and country totals over a stream of case reports.

The totals are Spark streaming aggregations. Rows are partially aggregated before the shuffle, and
the state has one entry per date, or per country and date, regardless of the number of provinces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64, year
from pyspark.sql.streaming import StreamingQuery

from casetrends.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean,
    with_integer_counts,
)
from casetrends.operators.dating import filter_valid_dates
from casetrends.operators.population import with_population
from casetrends.operators.series import sum_by, with_ratios, with_reported_changes
from casetrends.schema import COUNT_COLUMNS, COUNTRY_KEY
from casetrends.sources.versioned import VersionedTable, filter_by_keys
from casetrends.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start,
    stream_table,
    with_state_partitions,
)

WORLD_STATE_PARTITIONS = 2
COUNTRY_STATE_PARTITIONS = 8
COUNTRY_BUCKETS = 4


def world_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the output table of :func:`stream_world_totals`, with one row per date."""
    schema = (
        "date date, n_rows bigint, confirmed bigint, deaths bigint, recovered bigint, "
        "active bigint, deaths_per_100_cases double"
    )
    return VersionedTable(spark, f"{output_dir}/world", schema, year("date"))


def stream_world_totals(
    spark: SparkSession,
    reports: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain daily world totals from the case reports arriving at ``reports``."""
    session = with_state_partitions(spark, WORLD_STATE_PARTITIONS)
    cases_df = _stream_dated_cases(session, reports, pace, rules).withColumn(
        "n_rows", lit(1)
    )
    totals_df = with_ratios(
        sum_by(cases_df, ["date"], ["n_rows", *COUNT_COLUMNS]), ["deaths_per_100_cases"]
    )
    table = world_table(spark, output_dir)
    return start(
        totals_df,
        lambda batch_df, _: table.upsert(batch_df, ["date"]),
        table.path,
        pace,
    )


def country_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the output table of :func:`stream_country_daily`, hash-partitioned by country."""
    schema = (
        "country string, date date, confirmed bigint, deaths bigint, new_cases bigint, "
        "new_deaths bigint, population bigint, cases_per_million double"
    )
    bucket = pmod(xxhash64("country"), lit(COUNTRY_BUCKETS))
    return VersionedTable(spark, f"{output_dir}/countries", schema, bucket)


def stream_country_daily(
    spark: SparkSession,
    reports: str,
    population: DataFrame,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain each country's totals, daily changes and incidence.

    A late row affects the totals for its own date and the daily changes for the next, so the sink
    recomputes the daily changes of the affected countries from their stored totals.
    """
    keys = ["country", "date"]
    measures = ["confirmed", "deaths"]
    session = with_state_partitions(spark, COUNTRY_STATE_PARTITIONS)
    cases_df = _stream_dated_cases(session, reports, pace, rules).filter(
        "country IS NOT NULL"
    )
    table = country_table(spark, output_dir)

    def recompute_metrics(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = filter_by_keys(
            existing_df, changes_df.select(*keys), "left_anti"
        )
        totals_df = changes_df.unionByName(unchanged_df.select(*changes_df.columns))
        return with_population(
            with_reported_changes(totals_df, COUNTRY_KEY, measures), population
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, COUNTRY_KEY, recompute_metrics)

    return start(sum_by(cases_df, keys, measures), upsert_batch, table.path, pace)


def _stream_dated_cases(
    spark: SparkSession, reports: str, pace: TriggerConfig, rules: CleaningRules
) -> DataFrame:
    reports_df = stream_table(spark, reports, "case_reports", pace)
    return filter_valid_dates(clean(with_integer_counts(reports_df), rules))
