"""Country-level queries."""

from pyspark.sql import DataFrame, SparkSession

from casetrends.operators.population import with_population
from casetrends.operators.snapshots import latest_totals
from casetrends.plans.inputs import country_sums, population
from casetrends.reports import countries
from casetrends.schema import COUNT_COLUMNS, COUNTRY_KEY
from casetrends.sources.tables import read_table


def country_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate provinces to one row per country and date."""
    return countries.totals_with_known_country(country_sums(spark, data_dir))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries that have a report with a valid date."""
    return country_date_totals(spark, data_dir).select("country").distinct()


def country_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's raw daily changes, null on its first date and possibly negative."""
    return countries.country_changes(country_sums(spark, data_dir))


def country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative totals and reported daily changes per country and date."""
    return countries.country_daily(country_sums(spark, data_dir))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and new cases for each country that reported on the latest date."""
    latest = latest_totals(country_daily(spark, data_dir), COUNTRY_KEY)
    return latest.select("country", *COUNT_COLUMNS, "new_cases")


def attach_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest country totals with population and cases per million."""
    return with_population(country_totals(spark, data_dir), population(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's confirmed total a week before the latest date and the change since."""
    latest = countries.latest_week_change(country_daily(spark, data_dir))
    return latest.select("country", "confirmed_last_week", "week_change")


def country_wise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest totals with ratios, incidence and week-over-week growth."""
    return countries.country_wise(
        country_daily(spark, data_dir), population(spark, data_dir)
    )


def country_wise_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fatality rate, incidence and week-over-week growth per country and date."""
    daily = country_daily(spark, data_dir)
    return countries.country_wise_history(daily, population(spark, data_dir))


def epidemic_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each country's outbreak."""
    return countries.epidemic_span(country_sums(spark, data_dir))


def severity_by_median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidence and fatality rate for countries grouped into 10-year median age buckets."""
    population_df = read_table(spark, data_dir, "country_population")
    return countries.severity_by_median_age(
        country_wise(spark, data_dir), population_df
    )
