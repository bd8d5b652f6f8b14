"""Queries for the country leaderboards."""

from pyspark.sql import DataFrame, SparkSession

from casetrends.plans.countries import country_daily, country_wise
from casetrends.reports import countries, leaderboards


def country_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ten top-15 leaderboards in one table."""
    return leaderboards.country_leaderboards(country_wise(spark, data_dir))


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by cases for each date, with their previous day's rank."""
    return leaderboards.leaderboard_history(country_daily(spark, data_dir))


def deaths_vs_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-scale scatter plot data for the top 15 countries by deaths."""
    return leaderboards.deaths_vs_confirmed(
        countries.latest_week_change(country_daily(spark, data_dir))
    )


def top_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by confirmed cases."""
    return _build_leaderboard(spark, data_dir, "confirmed")


def top_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by deaths."""
    return _build_leaderboard(spark, data_dir, "deaths")


def top_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by recoveries."""
    return _build_leaderboard(spark, data_dir, "recovered")


def top_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by active cases."""
    return _build_leaderboard(spark, data_dir, "active")


def top_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by deaths per 100 cases."""
    return _build_leaderboard(spark, data_dir, "deaths_per_100_cases")


def top_recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by recoveries per 100 cases."""
    return _build_leaderboard(spark, data_dir, "recovered_per_100_cases")


def top_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by new cases on the latest date."""
    return _build_leaderboard(spark, data_dir, "new_cases")


def top_cases_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by incidence, among those with over a million people."""
    return _build_leaderboard(spark, data_dir, "cases_per_million")


def top_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by week-over-week increase in cases."""
    return _build_leaderboard(spark, data_dir, "week_change")


def top_week_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries above 100 cases by weekly growth rate, with their case counts."""
    latest = countries.latest_week_change(country_daily(spark, data_dir))
    return leaderboards.leaderboard(latest, "week_pct_increase").select(
        "rank", "country", "week_pct_increase", "confirmed_last_week", "confirmed"
    )


def _build_leaderboard(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    ranked = leaderboards.leaderboard(country_wise(spark, data_dir), metric)
    return ranked.select("rank", "country", metric)
