"""Data quality reports for issues that cleaning, aggregation and clamping would hide."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    first,
    inline,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from casetrends.operators.cleaning import DEFAULT_RULES, CleaningRules, is_ship
from casetrends.operators.dating import filter_valid_dates
from casetrends.operators.series import (
    series_window,
    aggregate_over_days,
    sum_by,
    preaggregate_by_raw_date,
    with_changes,
)
from casetrends.operators.snapshots import latest_date
from casetrends.reports.locations import drop_missing_country, location_totals
from casetrends.schema import (
    COUNTRY_KEY,
    LOCATION_KEY,
    LOCATION_DATE_KEY,
    REPORTED_COLUMNS,
)

_HAS_NULL_COUNT = "(confirmed IS NULL OR deaths IS NULL OR recovered IS NULL)"
_ROW_QUALITY_CHECKS = {
    "n_no_province": "province IS NULL",
    "n_null_counts": _HAS_NULL_COUNT,
    "n_negative": "least(confirmed, deaths, recovered) < 0",
    # On 64-bit overflow, the sign of the operands determines whether the sum exceeds confirmed.
    "n_inconsistent": (
        f"NOT {_HAS_NULL_COUNT} AND coalesce(try_add(deaths, recovered) > confirmed, deaths > 0)"
    ),
}


def case_quality_profile(typed_df: DataFrame) -> DataFrame:
    """Return the failed row count for each quality check and the date range per raw country."""
    flags = {
        name: expr(f"if({condition}, 1, 0)")
        for name, condition in _ROW_QUALITY_CHECKS.items()
    }
    flagged_df = typed_df.withColumns({"n_rows": lit(1), **flags})
    return (
        preaggregate_by_raw_date(flagged_df, COUNTRY_KEY, ["n_rows", *flags])
        .groupBy("country")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr("sum(if(date IS NULL, n_rows, 0))").alias("n_undated"),
            *(F.sum(name).alias(name) for name in flags),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def repeated_report_keys(cases_df: DataFrame) -> DataFrame:
    """Find duplicate location-date keys. ``n_variants = 1`` indicates exact duplicates."""
    return (
        filter_valid_dates(drop_missing_country(cases_df))
        .groupBy(*LOCATION_DATE_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(*REPORTED_COLUMNS).alias("n_variants"),
            F.min("confirmed").alias("min_confirmed"),
            F.max("confirmed").alias("max_confirmed"),
            F.sum("confirmed").alias("sum_confirmed"),
        )
        .filter("n_rows > 1")
    )


def count_rows_per_location(cases_df: DataFrame) -> DataFrame:
    """Return the row count (``n_rows``) for each exact location spelling."""
    return (
        drop_missing_country(cases_df)
        .groupBy(*LOCATION_KEY)
        .agg(count("*").alias("n_rows"))
    )


def location_name_variants(cases_df: DataFrame, counted: bool = False) -> DataFrame:
    """Map each variant spelling of a location to its most frequent spelling.

    Reports match names exactly, so each variant creates a separate series. Spellings are grouped
    if they differ only in leading or trailing spaces, case or Unicode normalization. Set
    ``counted`` if ``cases_df`` is already the output of :func:`count_rows_per_location`.
    """
    counts_df = cases_df if counted else count_rows_per_location(cases_df)
    normalized_keys = (collate(trim(name), "UNICODE_CI") for name in LOCATION_KEY)
    window = Window.partitionBy(*normalized_keys).orderBy(desc("n_rows"), *LOCATION_KEY)
    canonical_cols = {
        f"usual_{name}": first(name).over(window) for name in (*LOCATION_KEY, "n_rows")
    }
    return counts_df.withColumns(canonical_cols).filter(
        "country != usual_country OR province != usual_province"
    )


def downward_revisions(totals_df: DataFrame) -> DataFrame:
    """Find decreases in a location's cumulative totals between consecutive rows, per measure."""
    window = series_window(LOCATION_KEY)
    decreases_df = totals_df.withColumns(
        {
            f"previous_{name}": lag(name).over(window)
            for name in ("date", *REPORTED_COLUMNS)
        }
    ).filter(" OR ".join(f"{name} < previous_{name}" for name in REPORTED_COLUMNS))
    measures = [
        struct(
            lit(name).alias("measure"),
            "previous_date",
            col(f"previous_{name}").alias("previous_value"),
            col(name).alias("value"),
        )
        for name in REPORTED_COLUMNS
    ]
    return (
        decreases_df.select(*LOCATION_DATE_KEY, inline(array(*measures)))
        .filter("value < previous_value")
        .withColumn("decrease", expr("previous_value - value"))
    )


def reporting_gaps(cases_df: DataFrame) -> DataFrame:
    """Find missing date ranges between each location's first report and the table's latest date."""
    return (
        location_totals(cases_df)
        .withColumn("next_date", lead("date").over(series_window(LOCATION_KEY)))
        .withColumn("beyond", date_add(latest_date(drop_missing_country(cases_df)), 1))
        .withColumn("next_date", coalesce("next_date", "beyond"))
        .selectExpr(
            *LOCATION_KEY,
            "date + 1 AS first_missing",
            "next_date - 1 AS last_missing",
            "datediff(next_date, date) - 1 AS days",
            "next_date = beyond AS is_open",
        )
        .filter("days > 0")
    )


def backlog_spikes(
    daily_df: DataFrame, lookback_days: int = 14, min_days: int = 7, factor: float = 10
) -> DataFrame:
    """Find days whose new cases exceed ``factor`` times the trailing median, floored at 1.

    Missing days are ignored. Days with fewer than ``min_days`` rows in their lookback window are
    not evaluated.
    """
    trailing_cases = aggregate_over_days(
        "collect_list(new_cases)", LOCATION_KEY, lookback_days, 1
    )
    return (
        daily_df.select(*LOCATION_DATE_KEY, "new_cases", trailing_cases.alias("recent"))
        .filter((col("new_cases") > factor) & (size("recent") >= min_days))
        .withColumns({"recent": sort_array("recent"), "n_days": size("recent")})
        .withColumn(
            "baseline",
            expr("(recent[int((n_days - 1) / 2)] + recent[int(n_days / 2)]) / 2"),
        )
        .filter(col("new_cases") > factor * col("baseline"))
        .select(*LOCATION_DATE_KEY, "new_cases", "baseline", "n_days")
    )


def new_case_reconciliation(country_totals_df: DataFrame) -> DataFrame:
    """Reconcile reported new cases with the change in the world total for each date.

    Clamping hides downward revisions, and a country's first report counts as zero new cases. The
    ``unexplained`` residual comes from countries that skipped a date and rows with a null country.
    """
    return (
        with_changes(country_totals_df, COUNTRY_KEY, ["confirmed"])
        .selectExpr(
            "date", "confirmed", "new_cases AS change", "country IS NOT NULL AS named"
        )
        .groupBy("date")
        .agg(
            expr("sum(if(named AND change > 0, change, 0))").alias("new_cases"),
            expr("sum(if(named AND change < 0, -change, 0))").alias("revised_down"),
            expr("sum(if(named AND change IS NULL, confirmed, 0))").alias("entering"),
            F.sum("confirmed").alias("world"),
            bool_or("named").alias("has_country"),
        )
        .withColumn("world_change", col("world") - lag("world").over(series_window(())))
        .withColumn(
            "unexplained", expr("world_change - new_cases + revised_down - entering")
        )
        .filter("has_country")
        .drop("world", "has_country")
    )


def world_total_reconciliation(
    typed_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Sum all raw rows by date and bucket: ``ship``, ``no_country`` or ``country``.

    Rows without a valid date are grouped under a null date.
    """
    bucket = (
        when(is_ship(rules), "ship")
        .when(col("country").isNull(), "no_country")
        .otherwise("country")
    )
    labeled_df = typed_df.fillna(0, list(REPORTED_COLUMNS)).withColumns(
        {"bucket": bucket, "n_rows": lit(1)}
    )
    measures = ["n_rows", *REPORTED_COLUMNS]
    return sum_by(
        preaggregate_by_raw_date(labeled_df, ["bucket"], measures),
        ["date", "bucket"],
        measures,
    )
