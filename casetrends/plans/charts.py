"""Queries for the data behind each chart."""

from pyspark.sql import DataFrame, SparkSession

from casetrends.jobs.exports import export_heatmap
from casetrends.plans import countries, world
from casetrends.plans.inputs import cleaned_reports
from casetrends.reports import charts
from casetrends.workspace import scratch_folder


def cases_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return area chart data: global recoveries, deaths and active cases per date."""
    return charts.status_over_time(world.daily_totals(spark, data_dir))


def latest_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global breakdown of active cases, deaths and recoveries on the latest date."""
    return charts.latest_composition(world.daily_totals(spark, data_dir))


def daily_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven global daily series for the totals, ratios and spread panels."""
    return charts.daily_panels(world.day_wise(spark, data_dir))


def calendar_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily change in global confirmed cases with calendar grid positions."""
    return charts.with_calendar_position(world.global_new_cases(spark, data_dir))


def calendar_new_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected country count and its daily change with calendar grid positions."""
    return charts.with_calendar_position(
        world.newly_affected_countries(spark, data_dir)
    )


def epidemic_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epidemic comparison with one facet per measure."""
    return charts.epidemic_facets(world.epidemic_comparison(spark, data_dir))


def country_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked bar segments per country and date for cases, deaths and new cases."""
    return charts.country_stacked(countries.country_daily(spark, data_dir))


def country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data: each country's cases, deaths and new cases."""
    return charts.country_series(countries.country_daily(spark, data_dir))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cases and deaths per province, with country subtotals."""
    return charts.latest_hierarchy(cleaned_reports(spark, data_dir))


def province_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country and province treemap nodes for the latest cases and deaths, largest first."""
    return charts.province_treemap(cleaned_reports(spark, data_dir))


def new_case_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bubble chart data: the days on which each country had new cases."""
    return charts.new_case_bubbles(countries.country_daily(spark, data_dir))


def new_case_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's raw daily changes and its position in a four-column facet grid."""
    return charts.new_case_facets(countries.country_deltas(spark, data_dir))


def active_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active cases for every country and date, and export the matrix in wide format."""
    daily = countries.country_daily(spark, data_dir)
    return export_heatmap(daily, scratch_folder(spark, "heatmap"))


def span_gantt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gantt chart data: each country's outbreak span, ranked by duration."""
    return charts.span_gantt(countries.epidemic_span(spark, data_dir))
