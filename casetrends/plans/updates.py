"""Queries that apply the update feed."""

from pyspark.sql import DataFrame, SparkSession

from casetrends.jobs import corrections
from casetrends.operators.updates import apply_updates, get_valid_updates
from casetrends.plans.inputs import cleaned_reports
from casetrends.reports import history
from casetrends.sources.tables import read_table
from casetrends.workspace import scratch_folder


def case_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the case table, upsert the feed's new dates and corrections, and return the result."""
    table_dir = scratch_folder(spark, "case-store")
    corrections.init_case_table(cleaned_reports(spark, data_dir), table_dir)
    return corrections.merge_updates(
        read_table(spark, data_dir, "case_updates"), table_dir
    )


def country_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country table, refresh it from the feed, and label each row's change type."""
    table_dir = scratch_folder(spark, "country-store")
    cases = cleaned_reports(spark, data_dir)
    updates = _read_valid_updates(spark, data_dir)
    corrections.init_country_table(cases, table_dir)
    return corrections.refresh_country_table(
        apply_updates(cases, updates), updates, table_dir
    )


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each province's daily report with its validity interval."""
    return history.report_version_history(_read_valid_updates(spark, data_dir))


def world_totals_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily world totals as of the end of each day in the update feed."""
    cases = cleaned_reports(spark, data_dir)
    updates = _read_valid_updates(spark, data_dir)
    return history.world_totals_by_vintage(cases, updates)


def _read_valid_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_updates(read_table(spark, data_dir, "case_updates"))
