"""Country reports. All derive from :func:`country_totals`, the only step that reads case rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from casetrends.functions.ratios import per_million
from casetrends.operators.population import with_population
from casetrends.operators.series import (
    RATIOS,
    WEEK_COLUMNS,
    outbreak_spans,
    total_by_day,
    with_changes,
    with_ratios,
    with_reported_changes,
    with_week_change,
)
from casetrends.operators.snapshots import latest_totals
from casetrends.schema import CHANGE_COLUMNS, COUNT_COLUMNS, COUNTRY_KEY


def country_totals(cases: DataFrame) -> DataFrame:
    """Sum cleaned rows per country and date, keeping null countries as their own group.

    ``n_positive`` and ``n_nonzero`` count the input rows with a positive or nonzero confirmed
    count, which a sum can mask. The output size is independent of the number of provinces.
    """
    flags = {
        "n_positive": expr("int(confirmed > 0)"),
        "n_nonzero": expr("int(confirmed != 0)"),
    }
    return total_by_day(cases.withColumns(flags), COUNTRY_KEY, [*COUNT_COLUMNS, *flags])


def totals_with_known_country(totals: DataFrame) -> DataFrame:
    """Return the counts per country and date, excluding rows with a null country."""
    return totals.filter("country IS NOT NULL").select(
        "country", "date", *COUNT_COLUMNS
    )


def country_daily(totals: DataFrame) -> DataFrame:
    """Return cumulative totals and reported daily changes per country and date."""
    return with_reported_changes(totals_with_known_country(totals), COUNTRY_KEY)


def country_changes(totals: DataFrame) -> DataFrame:
    """Compute unadjusted daily changes per country.

    Changes are null on a country's first date and negative after a downward revision.
    """
    return with_changes(totals_with_known_country(totals), COUNTRY_KEY).select(
        "country", "date", *CHANGE_COLUMNS.values()
    )


def latest_week_change(daily: DataFrame, days: int = 7) -> DataFrame:
    """Return latest-date totals and growth for countries with a report exactly ``days`` earlier."""
    growth_df = latest_totals(with_week_change(daily, COUNTRY_KEY, days), COUNTRY_KEY)
    return growth_df.filter("confirmed_last_week IS NOT NULL")


def country_wise(
    daily: DataFrame, population_df: DataFrame, days: int = 7
) -> DataFrame:
    """Return each country's latest totals with ratios, incidence and week-over-week growth."""
    return with_population(
        with_ratios(latest_week_change(daily, days)), population_df
    ).select(
        "country",
        *COUNT_COLUMNS,
        "new_cases",
        *RATIOS,
        "population",
        "cases_per_million",
        *WEEK_COLUMNS,
    )


def country_wise_history(
    daily: DataFrame, population_df: DataFrame, days: int = 7
) -> DataFrame:
    """Return the :func:`country_wise` fatality rate, incidence and growth as of each date."""
    fatality_columns = ["deaths_per_100_cases"]
    growth_df = with_week_change(daily, COUNTRY_KEY, days).filter(
        "confirmed_last_week IS NOT NULL"
    )
    return with_population(
        with_ratios(growth_df, fatality_columns), population_df
    ).select(
        "country",
        "date",
        "confirmed",
        "deaths",
        *fatality_columns,
        "cases_per_million",
        *WEEK_COLUMNS,
    )


def epidemic_span(totals: DataFrame) -> DataFrame:
    """Compute each outbreak's span, from its first positive row to the day after its last increase."""
    daily = with_changes(
        totals.filter("country IS NOT NULL"), COUNTRY_KEY, ["confirmed"]
    )
    return outbreak_spans(daily, COUNTRY_KEY, col("n_positive") > 0)


def severity_by_median_age(
    country_report: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Compute pooled incidence and fatality rates by ten-year band of country median age.

    Countries with no population are excluded. A missing or unparseable age maps to a null band.
    """
    age = when(col("median_age").rlike(r"^\d{1,3}\z"), col("median_age")).cast("int")
    age_bands = population_df.select("country", (age - age % 10).alias("age_band"))
    band_totals = (
        country_report.filter("population IS NOT NULL")
        .join(age_bands, "country", "left")
        .groupBy("age_band")
        .agg(
            count("*").alias("n_countries"),
            *(
                F.sum(name).alias(name)
                for name in ("population", "confirmed", "deaths")
            ),
        )
    )
    return with_ratios(band_totals, ["deaths_per_100_cases"]).withColumn(
        "cases_per_million", per_million(col("confirmed"), col("population"))
    )
