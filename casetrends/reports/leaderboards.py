"""Country leaderboards. Infinity ranks first, nulls are excluded, and country name breaks ties."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, log10, row_number, when

from casetrends.operators.ranking import LEADERBOARD_SIZE, top_k, top_k_per_group
from casetrends.operators.reshaping import unpivot_measures
from casetrends.operators.series import aggregate_over_days
from casetrends.schema import COUNTRY_KEY

LEADERBOARD_METRICS = (
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "deaths_per_100_cases",
    "recovered_per_100_cases",
    "new_cases",
    "cases_per_million",
    "week_change",
    "week_pct_increase",
)

# Small denominators inflate rates, so these metrics only rank countries strictly above a threshold.
Thresholds = Mapping[str, tuple[str, int]]
MIN_THRESHOLDS: Thresholds = {
    "cases_per_million": ("population", 1_000_000),
    "week_pct_increase": ("confirmed", 100),
}


def leaderboard(
    country_report: DataFrame,
    metric: str,
    k: int = LEADERBOARD_SIZE,
    thresholds: Thresholds = MIN_THRESHOLDS,
) -> DataFrame:
    """Return the top ``k`` rows of a country report by ``metric``, with their ``rank``."""
    return top_k(
        country_report.filter(_exceeds_threshold(metric, thresholds)),
        metric,
        "country",
        k,
    )


def country_leaderboards(
    country_report: DataFrame,
    k: int = LEADERBOARD_SIZE,
    thresholds: Thresholds = MIN_THRESHOLDS,
) -> DataFrame:
    """Build all leaderboards in one pass over the report, as ``board, rank, country, value``."""
    eligible_metrics = country_report.select(
        "country",
        *(
            when(_exceeds_threshold(name, thresholds), col(name)).alias(name)
            for name in LEADERBOARD_METRICS
        ),
    )
    long_df = unpivot_measures(
        eligible_metrics, COUNTRY_KEY, LEADERBOARD_METRICS, name="board"
    )
    return top_k_per_group(long_df, ["board"], "value", "country", k).select(
        "board", "rank", "country", "value"
    )


def deaths_vs_confirmed(
    country_report: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` countries by deaths with log10 counts, null for counts below 1."""
    return leaderboard(country_report, "deaths", k).select(
        "rank",
        "country",
        "confirmed",
        "deaths",
        log10("confirmed").alias("log_confirmed"),
        log10("deaths").alias("log_deaths"),
    )


def leaderboard_history(daily: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return each date's top ``k`` countries by confirmed cases and their prior-day overall rank."""
    rank_window = Window.partitionBy("date").orderBy(desc("confirmed"), "country")
    return (
        daily.select(
            "date", row_number().over(rank_window).alias("rank"), "country", "confirmed"
        )
        .withColumn(
            "previous_rank", aggregate_over_days("max(rank)", COUNTRY_KEY, 1, 1)
        )
        .filter(col("rank") <= k)
    )


def _exceeds_threshold(metric: str, thresholds: Thresholds) -> Column:
    if metric not in thresholds:
        return lit(True)
    column, threshold = thresholds[metric]
    return col(column) > threshold
