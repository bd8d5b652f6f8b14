"""Location-level queries, keyed by country and province."""

from pyspark.sql import DataFrame, SparkSession

from casetrends.plans.inputs import cleaned_reports, location_sums
from casetrends.reports import geography, locations, trends


def location_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative totals and reported daily changes per province and date."""
    return locations.location_daily(cleaned_reports(spark, data_dir))


def location_wise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's latest totals with ratios and week-over-week growth."""
    return locations.location_wise(cleaned_reports(spark, data_dir))


def location_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, peak and end of the outbreak in each province."""
    return locations.location_span(location_daily(spark, data_dir))


def top_provinces_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 15 provinces by week-over-week increase in cases."""
    return locations.top_provinces(cleaned_reports(spark, data_dir))


def location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by latest confirmed cases, with the cumulative share of the global total."""
    return locations.location_ranking(cleaned_reports(spark, data_dir))


def hierarchy_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly new cases and deaths at province, country and world level."""
    return locations.weekly_rollup(location_daily(spark, data_dir))


def last_known_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country totals from each province's latest report, and the portion that is stale."""
    return locations.last_known_country_totals(location_sums(spark, data_dir))


def filled_location_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's series with totals forward-filled over missing dates."""
    return trends.filled_location_series(cleaned_reports(spark, data_dir))


def rolling_week_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 7-day average of new cases and deaths per province."""
    return trends.rolling_average(location_daily(spark, data_dir))


def curves_since_100_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's typical growth curve, aligning provinces by days since 100 cases."""
    return trends.curves_since_threshold(location_sums(spark, data_dir))


def case_free_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least two weeks in which an affected province had no new cases."""
    return trends.case_free_runs(cleaned_reports(spark, data_dir))


def death_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate new deaths with new cases lagged by 0 to 21 days, per country."""
    return trends.death_lag_correlation(location_daily(spark, data_dir))


def approx_affected_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of provinces with cases per day, week and month."""
    return trends.approx_affected_locations(cleaned_reports(spark, data_dir))


def approx_new_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, p90 and p99 of new cases across provinces per date."""
    return trends.approx_new_case_quantiles(location_daily(spark, data_dir))


def outbreak_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent grid cells with active cases into areas, ignoring borders."""
    return geography.outbreak_areas(cleaned_reports(spark, data_dir))
