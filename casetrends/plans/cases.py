"""Queries that return case rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from casetrends.operators import cleaning
from casetrends.operators.dating import parse_dates, with_date
from casetrends.operators.snapshots import snapshot
from casetrends.plans.inputs import cleaned_reports, counted_reports
from casetrends.schema import CLEAN_COLUMNS, TYPED_COLUMNS


def typed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports with parsed dates and integer counts; unparseable values are null."""
    return with_date(counted_reports(spark, data_dir)).select(*TYPED_COLUMNS)


def ship_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cruise ship reports, which are excluded from the country reports."""
    return parse_dates(
        cleaning.filter_ship_rows(counted_reports(spark, data_dir))
    ).select(*TYPED_COLUMNS)


def ship_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ship reports for the latest date on which any ship reported."""
    ships = cleaning.filter_ship_rows(counted_reports(spark, data_dir))
    return snapshot(ships).rows.select(*TYPED_COLUMNS)


def exclude_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning step 1: filter ship rows out of the typed reports."""
    return cleaning.exclude_ships(typed_cases(spark, data_dir))


def with_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning step 2: add active cases, null where a count is missing."""
    return cleaning.with_active(exclude_ships(spark, data_dir))


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning step 3: resolve country aliases, leaving missing values null."""
    return cleaning.normalize_country(with_active(spark, data_dir))


def clean_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with ships excluded, active cases added, aliases resolved and nulls filled."""
    return with_date(cleaned_reports(spark, data_dir)).select(*CLEAN_COLUMNS)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned reports for the latest date."""
    return snapshot(cleaned_reports(spark, data_dir)).rows.select(*CLEAN_COLUMNS)


def snapshot_days_before(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Return the cleaned reports from exactly ``days`` days before the latest date."""
    return snapshot(cleaned_reports(spark, data_dir), [days]).rows.select(
        *CLEAN_COLUMNS
    )


def latest_and_week_ago_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned reports for the latest date and a week earlier, labelled by ``snapshot``."""
    df, latest = snapshot(cleaned_reports(spark, data_dir), [0, 7])
    label = when(col("date") == latest, "latest").otherwise("week_ago")
    return df.select(label.alias("snapshot"), *CLEAN_COLUMNS)
