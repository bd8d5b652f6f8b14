"""Reports per location, that is per exact country and province. These grow with the data.

A report that needs only the last days takes cleaned rows and filters them before any shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, max_by, try_divide, when

from casetrends.functions.dates import week_start
from casetrends.operators.dating import filter_valid_dates
from casetrends.operators.ordering import scan_in_order
from casetrends.operators.ranking import LEADERBOARD_SIZE, top_k_per_group
from casetrends.operators.reshaping import hierarchy_rollup
from casetrends.operators.series import (
    RATIOS,
    WEEK_COLUMNS,
    outbreak_spans,
    sum_by,
    total_by_day,
    with_ratios,
    with_reported_changes,
    with_week_change,
)
from casetrends.operators.skew import hot_key_condition
from casetrends.operators.snapshots import snapshot
from casetrends.schema import (
    COUNT_COLUMNS,
    COUNTRY_KEY,
    LOCATION_KEY,
    LOCATION_DATE_KEY,
)


def drop_missing_country(cases: DataFrame) -> DataFrame:
    """The rows that belong to a location, which takes a country."""
    return cases.filter("country IS NOT NULL")


def preaggregate_hot_locations(cases: DataFrame) -> DataFrame:
    """The dated rows of all locations, those of one that would crowd a task summed per day.

    These rows can be shuffled before :func:`location_totals`, in the way that a later step needs
    them, and one shuffle then serves both. Finding such locations takes a job in advance.
    """
    rows = filter_valid_dates(drop_missing_country(cases)).select(
        *LOCATION_DATE_KEY, *COUNT_COLUMNS
    )
    hot = hot_key_condition(drop_missing_country(cases), LOCATION_KEY)
    return rows.filter(~hot).union(
        sum_by(rows.filter(hot), LOCATION_DATE_KEY, COUNT_COLUMNS)
    )


def location_totals(cases: DataFrame) -> DataFrame:
    """Cleaned rows summed per location and date, ready for work along each location's series.

    The rows are combined before any shuffle, so even a much-repeated report cannot crowd a task.
    """
    return sum_by(
        filter_valid_dates(drop_missing_country(cases)),
        LOCATION_DATE_KEY,
        COUNT_COLUMNS,
    )


def location_daily(cases: DataFrame) -> DataFrame:
    """Running totals and reported daily changes per location and date."""
    return with_reported_changes(location_totals(cases), LOCATION_KEY)


def location_wise(cases: DataFrame, days: int = 7) -> DataFrame:
    """The latest state of each location that reported then and exactly ``days`` before.

    Such a location's previous row lies within those days, so older rows are not read.
    """
    recent, latest = snapshot(drop_missing_country(cases), range(days + 1))
    daily = with_reported_changes(
        total_by_day(recent, LOCATION_KEY), LOCATION_KEY, ["confirmed"]
    )
    compared = with_week_change(daily, LOCATION_KEY, days)
    current = compared.filter(
        (col("date") == latest) & col("confirmed_last_week").isNotNull()
    )
    return with_ratios(current).select(
        *LOCATION_KEY, *COUNT_COLUMNS, "new_cases", *RATIOS, *WEEK_COLUMNS
    )


def top_provinces(
    cases: DataFrame, k: int = LEADERBOARD_SIZE, days: int = 7
) -> DataFrame:
    """Each country's ``k`` provinces with the largest increase over the last ``days``."""
    recent, latest = snapshot(drop_missing_country(cases), [0, days])
    now = F.sum(when(col("date") == latest, col("confirmed")))
    before = F.sum(when(col("date") < latest, col("confirmed")))
    changes = recent.groupBy(*LOCATION_KEY).agg(
        now.alias("confirmed"), (now - before).alias("week_change")
    )
    return top_k_per_group(changes, COUNTRY_KEY, "week_change", "province", k).select(
        "country", "rank", "province", "confirmed", "week_change"
    )


def location_ranking(cases: DataFrame) -> DataFrame:
    """All locations by their latest confirmed cases, with the share held down to each position."""
    totals = sum_by(
        snapshot(drop_missing_country(cases)).rows, LOCATION_KEY, ["confirmed"]
    )
    ranked = scan_in_order(
        totals,
        (),
        [desc("confirmed"), *LOCATION_KEY],
        running={"running_confirmed": "confirmed"},
    )
    share = try_divide("running_confirmed", ranked.agg(F.sum("confirmed")).scalar())
    return ranked.select(
        "position",
        *LOCATION_KEY,
        "confirmed",
        "running_confirmed",
        share.alias("running_share"),
    )


def location_span(daily: DataFrame) -> DataFrame:
    """The start, end and first highest day of each location's outbreak."""
    highest = F.max("new_cases").over(Window.partitionBy("province", "country"))
    at_peak = expr("new_cases > 0 AND new_cases = highest")
    return outbreak_spans(
        daily.withColumn("highest", highest),
        LOCATION_KEY,
        col("confirmed") > 0,
        F.min(when(at_peak, col("date"))).alias("peak_date"),
        F.max("new_cases").alias("peak_new_cases"),
    ).select(
        *LOCATION_KEY,
        "start_date",
        "finish_date",
        "days",
        "peak_date",
        "peak_new_cases",
    )


def location_weekly(daily: DataFrame) -> DataFrame:
    """New cases and deaths per location and Monday-to-Sunday week."""
    weeks = daily.withColumn("week_start", week_start(col("date")))
    return sum_by(weeks, [*LOCATION_KEY, "week_start"], ["new_cases", "new_deaths"])


def weekly_rollup(daily: DataFrame) -> DataFrame:
    """Weekly new cases, new deaths and reporting locations by province, country and world."""
    weekly = location_weekly(daily).withColumn("n_locations", lit(1))
    return hierarchy_rollup(
        weekly, ["new_cases", "new_deaths", "n_locations"], ["week_start"]
    )


def last_known_country_totals(totals: DataFrame) -> DataFrame:
    """Country totals from each location's own last report, and how much of that is stale."""
    last_reports = totals.groupBy(*LOCATION_KEY).agg(
        F.max("date").alias("date"),
        *(max_by(name, "date").alias(name) for name in ("confirmed", "deaths")),
        lit(1).alias("n_locations"),
    )
    by_date = sum_by(
        last_reports, ["country", "date"], ["n_locations", "confirmed", "deaths"]
    )
    countries = by_date.groupBy("country").agg(
        *(F.sum(name).alias(name) for name in ("n_locations", "confirmed", "deaths")),
        *(
            max_by(name, "date").alias(f"newest_{name}")
            for name in ("n_locations", "confirmed")
        ),
        F.min("date").alias("oldest_date"),
        F.max("date").alias("newest_date"),
    )
    # The latest date is found among the country rows, which saves a second pass over the cases.
    is_current = col("newest_date") == F.max("newest_date").over(Window.partitionBy())
    return countries.withColumn("is_current", is_current).selectExpr(
        "country",
        "n_locations",
        "n_locations - if(is_current, newest_n_locations, 0) AS n_stale",
        "confirmed",
        "deaths",
        "confirmed - if(is_current, newest_confirmed, 0) AS stale_confirmed",
        "oldest_date",
    )
