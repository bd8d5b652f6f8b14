"""Data quality queries for the case reports and the population table."""

from pyspark.sql import DataFrame, SparkSession

from casetrends.jobs.curation import publish_curated
from casetrends.plans.inputs import (
    cleaned_reports,
    counted_reports,
    country_sums,
    location_sums,
)
from casetrends.plans.locations import location_daily
from casetrends.reports import population_audit, quality
from casetrends.sources.tables import read_table
from casetrends.workspace import scratch_folder


def case_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each country's raw reports for data quality issues that cleaning would mask."""
    return quality.case_quality_profile(counted_reports(spark, data_dir))


def repeated_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate province and date keys, whose rows are summed in downstream reports."""
    return quality.repeated_report_keys(cleaned_reports(spark, data_dir))


def location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map province and country name variants that split a series to their canonical spelling."""
    return quality.location_name_variants(cleaned_reports(spark, data_dir))


def curated_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge name variants, deduplicate reports and forward-fill missing counts."""
    return publish_curated(
        counted_reports(spark, data_dir), scratch_folder(spark, "curated")
    )


def downward_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every decrease in a province's cumulative total."""
    return quality.downward_revisions(location_sums(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a province has no reports."""
    return quality.reporting_gaps(cleaned_reports(spark, data_dir))


def backlog_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a province's new cases spike far above its recent baseline."""
    return quality.backlog_spikes(location_daily(spark, data_dir))


def new_case_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported new cases with the change in the world total for each date."""
    return quality.new_case_reconciliation(country_sums(spark, data_dir))


def world_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the raw daily totals into ships, rows without a country, and countries."""
    return quality.world_total_reconciliation(counted_reports(spark, data_dir))


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each country's population entry as matched, overridden, missing or unused."""
    return population_audit.population_coverage(
        country_sums(spark, data_dir),
        read_table(spark, data_dir, "country_population"),
        read_table(spark, data_dir, "population_overrides"),
    )


def population_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three closest names for each reporting country not in the population table."""
    population_df = read_table(spark, data_dir, "country_population")
    return population_audit.population_name_suggestions(
        country_sums(spark, data_dir), population_df
    )
