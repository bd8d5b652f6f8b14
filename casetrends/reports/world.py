"""Worldwide daily reports. After the first aggregation, these tables have one row per date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, max_by, zeroifnull

from casetrends.functions.ratios import per_100
from casetrends.operators.cleaning import fill_missing, with_active
from casetrends.operators.series import (
    RATIOS,
    series_window,
    total_by_day,
    with_changes,
    with_ratios,
)
from casetrends.schema import COUNT_COLUMNS


def world_totals(cases_df: DataFrame) -> DataFrame:
    """Sum the count columns by date, from cleaned rows or finer-grained aggregates of them."""
    return total_by_day(cases_df)


def raw_world_totals(typed_df: DataFrame) -> DataFrame:
    """Sum the count columns by date from uncleaned rows, including ships."""
    return total_by_day(fill_missing(with_active(typed_df)))


def day_wise(country_daily_df: DataFrame) -> DataFrame:
    """Return totals, new cases, outcome ratios and the number of countries with cases per date."""
    sum_cols = [*COUNT_COLUMNS, "new_cases"]
    world_daily_df = country_daily_df.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        count_if(col("confirmed") != 0).alias("n_countries"),
    )
    return with_ratios(world_daily_df).select("date", *sum_cols, *RATIOS, "n_countries")


def world_new_cases(world_df: DataFrame) -> DataFrame:
    """Return the change in the world's confirmed total: null on the first date, may be negative."""
    return with_changes(world_df, (), ["confirmed"]).select("date", "new_cases")


def affected_countries(country_totals_df: DataFrame) -> DataFrame:
    """Count countries with any non-zero case row per date, with the change from the previous date."""
    previous_count = lag("n_countries").over(series_window(()))
    return (
        country_totals_df.filter("country IS NOT NULL AND n_nonzero > 0")
        .groupBy("date")
        .agg(count("*").alias("n_countries"))
        .withColumn("new_countries", col("n_countries") - previous_count)
    )


def latest_world_totals(world_df: DataFrame) -> DataFrame:
    """Return one row with confirmed and deaths on the latest date, or zeros if there is no date."""
    return world_df.agg(
        *(
            zeroifnull(max_by(name, "date")).alias(name)
            for name in ("confirmed", "deaths")
        )
    )


def epidemic_comparison(
    world_df: DataFrame,
    past_epidemics_df: DataFrame,
    name: str = "current",
    start_year: int = 2019,
    end_year: int = 2020,
) -> DataFrame:
    """Union the current epidemic's latest totals with past epidemics and add deaths per 100 cases."""
    current_df = latest_world_totals(world_df).select(
        lit(name).alias("epidemic"),
        lit(True).alias("is_current"),
        lit(start_year).alias("start_year"),
        lit(end_year).alias("end_year"),
        "confirmed",
        "deaths",
    )
    return current_df.unionByName(
        past_epidemics_df.withColumn("is_current", lit(False))
    ).withColumn("mortality", per_100(col("deaths"), col("confirmed")))
