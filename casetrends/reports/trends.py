"""Location time series reports: smoothing, gap filling, case-free runs, growth curves and lags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    date_sub,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    map_from_entries,
    percentile_approx,
    row_number,
    sequence,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from casetrends.functions.dates import week_start
from casetrends.operators.dating import filter_valid_dates
from casetrends.operators.medians import exact_min_median_max
from casetrends.operators.reshaping import unpivot_measures
from casetrends.operators.series import series_window, aggregate_over_days, with_changes
from casetrends.operators.snapshots import latest_date
from casetrends.reports.locations import drop_missing_country, location_totals
from casetrends.schema import COUNT_COLUMNS, LOCATION_KEY, LOCATION_DATE_KEY

# 2**14 registers give distinct counts a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def filled_location_series(cases_df: DataFrame) -> DataFrame:
    """Forward-fill daily totals from each location's first report to the table's latest date."""
    fill_end_date = date_sub(lead("date").over(series_window(LOCATION_KEY)), 1)
    reports_df = location_totals(cases_df).withColumn("until", fill_end_date)
    reports_df = reports_df.withColumn(
        "until", coalesce("until", latest_date(drop_missing_country(cases_df)))
    )
    return reports_df.select(
        *LOCATION_KEY,
        explode(sequence("date", "until")).alias("day"),
        col("date").alias("reported_on"),
        *COUNT_COLUMNS,
    ).withColumnRenamed("day", "date")


def rolling_average(daily_df: DataFrame, days: int = 7) -> DataFrame:
    """Average new cases and deaths over the trailing ``days``, counting missing days as zero."""
    return daily_df.select(
        *LOCATION_DATE_KEY,
        aggregate_over_days("count(*)", LOCATION_KEY, days - 1)
        .cast("int")
        .alias("n_days"),
        *(
            (aggregate_over_days(f"sum({name})", LOCATION_KEY, days - 1) / days).alias(
                f"avg_{name}"
            )
            for name in ("new_cases", "new_deaths")
        ),
    )


def curves_since_threshold(totals_df: DataFrame, threshold: int = 100) -> DataFrame:
    """Return min, median and max province totals by country and days since passing ``threshold``."""
    exceeded_date = when(col("confirmed") > threshold, col("date"))
    day_zero = F.min(exceeded_date).over(series_window(LOCATION_KEY))
    # Repartition first, or the window's shuffle would include ``exceeded_date`` as an extra column.
    series_df = totals_df.repartition(*LOCATION_KEY)
    aligned_df = series_df.withColumn("day_number", datediff("date", day_zero)).filter(
        "day_number >= 0"
    )
    return exact_min_median_max(
        aligned_df, ["country", "day_number"], "confirmed"
    ).selectExpr(
        "country",
        "day_number",
        "n_values AS n_locations",
        "least AS min_confirmed",
        "median AS median_confirmed",
        "greatest AS max_confirmed",
    )


def case_free_runs(cases_df: DataFrame, min_days: int = 14) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days without new cases per affected location.

    A missing day ends a run, and a location's first row is never part of one.
    """
    changes_df = with_changes(location_totals(cases_df), LOCATION_KEY, ["confirmed"])
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    run_id = unix_date("date") - row_number().over(series_window(LOCATION_KEY))
    return (
        changes_df.filter("confirmed > 0 AND new_cases <= 0")
        .withColumn("run", run_id)
        .groupBy(*LOCATION_KEY, "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("days"),
        )
        .filter(col("days") >= min_days)
        .withColumn(
            "is_open", col("last_date") == latest_date(drop_missing_country(cases_df))
        )
        .drop("run")
    )


def death_lag_correlation(daily_df: DataFrame, max_lag: int = 21) -> DataFrame:
    """Correlate location-level new deaths with lagged new cases for each country and lag."""
    lagged_cases = aggregate_over_days(
        "collect_list(struct(date AS case_date, new_cases))", LOCATION_KEY, max_lag
    )
    pairs_df = daily_df.select(
        "country", "date", "new_deaths", lagged_cases.alias("earlier")
    ).select("country", "date", "new_deaths", inline("earlier"))
    # Spark's ``corr`` fails on a constant column in ANSI mode, even if its result is not used.
    stddev_product = stddev_pop("new_cases") * stddev_pop("new_deaths")
    pearson = try_divide(covar_pop("new_cases", "new_deaths"), stddev_product)
    # Detect constant columns with min/max: merging partial variances may give slightly more than 0.
    both_vary = expr(
        "min(new_cases) < max(new_cases) AND min(new_deaths) < max(new_deaths)"
    )
    correlations_df = pairs_df.groupBy(
        "country", datediff("date", "case_date").alias("lag_days")
    ).agg(
        struct(
            count("*").alias("n_pairs"),
            when(both_vary, pearson).alias("correlation"),
        ).alias("found")
    )
    return (
        correlations_df.groupBy("country")
        .agg(
            map_from_entries(collect_list(struct("lag_days", "found"))).alias("by_lag")
        )
        .withColumn("lag_days", explode(sequence(lit(0), lit(max_lag))))
        .selectExpr(
            "country",
            "lag_days",
            "coalesce(by_lag[lag_days].n_pairs, 0) AS n_pairs",
            "by_lag[lag_days].correlation AS correlation",
        )
    )


def approx_affected_locations(cases_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct locations with cases per day, week and month.

    HyperLogLog sketches are built once per day, then merged for weeks and months.
    """
    date = col("date")
    periods = {"day": date, "week": week_start(date), "month": trunc(date, "month")}
    daily_sketches_df = (
        filter_valid_dates(drop_missing_country(cases_df).filter("confirmed != 0"))
        .groupBy("date")
        .agg(hll_sketch_agg(xxhash64(*LOCATION_KEY), HLL_LG_CONFIG_K).alias("sketch"))
        .withColumns(periods)
    )
    return (
        unpivot_measures(
            daily_sketches_df, ["sketch"], list(periods), "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_locations"))
    )


def approx_new_case_quantiles(
    daily_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of new cases across locations for each date."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = daily_df.groupBy("date").agg(
        count("*").alias("n_locations"),
        percentile_approx("new_cases", fractions, QUANTILE_ACCURACY).alias("values"),
    )
    pairs = inline(arrays_zip(lit(list(percentiles)), "values"))
    return quantiles_df.select(
        "date", "n_locations", pairs.alias("percentile", "new_cases")
    ).select("date", "percentile", "n_locations", "new_cases")
