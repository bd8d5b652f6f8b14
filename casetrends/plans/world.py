"""Queries for world-level aggregates."""

from pyspark.sql import DataFrame, SparkSession

from casetrends.plans.countries import country_daily
from casetrends.plans.inputs import cleaned_reports, counted_reports, country_sums
from casetrends.reports import charts, world
from casetrends.sources.tables import read_table

RAW_TOTALS_VIEW = "raw_daily_totals"


def day_wise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily world totals, new cases, outcome ratios and affected country counts."""
    return world.day_wise(country_daily(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cleaned counts per date, including rows without a country."""
    return world.world_totals(cleaned_reports(spark, data_dir))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worldwide confirmed cases and deaths on the latest date."""
    return world.latest_world_totals(daily_totals(spark, data_dir))


def global_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in worldwide confirmed cases between consecutive dates."""
    return world.world_new_cases(daily_totals(spark, data_dir))


def newly_affected_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count countries with cases per date, along with the change from the previous date."""
    return world.affected_countries(country_sums(spark, data_dir))


def affected_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count countries with cases per date."""
    return newly_affected_countries(spark, data_dir).drop("new_countries")


def raw_status_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily recovered, death and active counts in long format, including ships.

    Also registers the daily totals as the temporary view ``raw_daily_totals``.
    """
    totals = world.raw_world_totals(counted_reports(spark, data_dir))
    totals.createOrReplaceTempView(RAW_TOTALS_VIEW)
    return charts.status_over_time(spark.table(RAW_TOTALS_VIEW))


def raw_confirmed_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily confirmed cases and deaths, including ships."""
    totals = world.raw_world_totals(counted_reports(spark, data_dir))
    return totals.select("date", "confirmed", "deaths")


def epidemic_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current epidemic's latest totals and mortality with past epidemics."""
    past_epidemics = read_table(spark, data_dir, "past_epidemics")
    return world.epidemic_comparison(daily_totals(spark, data_dir), past_epidemics)
