"""Queries that run a stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from casetrends.plans.inputs import population
from casetrends.sources.case_files import downcast_line_numbers
from casetrends.sources.tables import table_path
from casetrends.streaming import case_files, feed, totals
from casetrends.workspace import scratch_folder


def stream_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming case files, appending each cleaned row exactly once."""
    output_dir = scratch_folder(spark, "case-stream")
    source_path = table_path(data_dir, "case_files")
    case_files.stream_case_files(spark, source_path, output_dir).awaitTermination()
    return downcast_line_numbers(
        case_files.read_stream_outputs(spark, output_dir).cases
    )


def stream_world_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily world totals, accepting arbitrarily late reports."""
    output_dir = scratch_folder(spark, "world-stream")
    source_path = table_path(data_dir, "case_reports")
    totals.stream_world_totals(spark, source_path, output_dir).awaitTermination()
    return totals.world_table(spark, output_dir).read()


def stream_country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each country's daily changes and incidence, handling out-of-order reports."""
    output_dir = scratch_folder(spark, "country-stream")
    source_path = table_path(data_dir, "case_reports")
    population_df = population(spark, data_dir)
    totals.stream_country_daily(
        spark, source_path, population_df, output_dir
    ).awaitTermination()
    return totals.country_table(spark, output_dir).read()


def stream_location_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each province's latest totals and daily change from the update feed."""
    output_dir = scratch_folder(spark, "location-stream")
    source_path = table_path(data_dir, "case_updates")
    feed.stream_location_latest(spark, source_path, output_dir).awaitTermination()
    return feed.latest_table(spark, output_dir).read().drop("last_days")


def stream_update_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's distinct, undated and backdated updates per hour and country."""
    output_dir = scratch_folder(spark, "feed-stream")
    source_path = table_path(data_dir, "case_updates")
    feed.stream_update_windows(spark, source_path, output_dir).awaitTermination()
    return feed.hourly_table(spark, output_dir).read()
