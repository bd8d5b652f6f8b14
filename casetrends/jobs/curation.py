"""Publish a curated case table that fixes the data quality issues found by the audits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, last, row_number

from casetrends.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    exclude_ships,
    normalize_country,
    rejection_reason,
    with_active,
)
from casetrends.operators.dating import filter_valid_dates, with_date
from casetrends.operators.series import series_window, sort_keys, with_reported_changes
from casetrends.operators.skew import hot_key_condition_from_counts
from casetrends.reports.locations import drop_missing_country
from casetrends.reports.quality import location_name_variants, count_rows_per_location
from casetrends.schema import (
    LOCATION_KEY,
    LOCATION_DATE_KEY,
    REPORTED_COLUMNS,
    TYPED_COLUMNS,
)
from casetrends.sources.commits import replace_output
from casetrends.sources.tables import write_table
from casetrends.workspace import broadcast_if_small, materialize


def publish_curated(
    typed_df: DataFrame, output_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write curated ``cases``, name mappings (``spellings``) and rejected rows (``set_aside``).

    Every input row is either counted in a curated row or rejected with a reason. Return the stored
    curated table.
    """
    normalized_df = drop_missing_country(
        normalize_country(exclude_ships(typed_df, rules), rules)
    ).fillna({"province": ""})
    flagged_df = with_date(typed_df).select(
        *TYPED_COLUMNS, rejection_reason(rules).alias("reason")
    )
    with replace_output(typed_df.sparkSession, output_dir) as path:
        write_table(flagged_df.filter("reason IS NOT NULL"), f"{path}/set_aside")
        row_counts_df = materialize(count_rows_per_location(normalized_df))
        variants_df = location_name_variants(row_counts_df, counted=True)
        mapping_df = broadcast_if_small(write_table(variants_df, f"{path}/spellings"))
        is_hot_key = hot_key_condition_from_counts(
            _with_canonical_names(row_counts_df, mapping_df), LOCATION_KEY, "n_rows"
        )
        return write_table(
            _build_curated_cases(
                _with_canonical_names(normalized_df, mapping_df), is_hot_key
            ),
            f"{path}/cases",
        )


def _with_canonical_names(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.drop("n_rows"), list(LOCATION_KEY), "left")
    return joined_df.withColumns(
        {name: coalesce(f"usual_{name}", name) for name in LOCATION_KEY}
    )


def _build_curated_cases(df: DataFrame, is_hot_key: Column) -> DataFrame:
    """Return one row per location and date with the maximum counts, forward-filling missing ones.

    Null and negative counts are treated as missing. ``carried`` flags forward-filled rows.
    """
    forward_filled = {
        name: last(f"own_{name}", ignorenulls=True).over(series_window(LOCATION_KEY))
        for name in REPORTED_COLUMNS
    }
    is_filled_sql = " OR ".join(
        f"own_{name} IS DISTINCT FROM {name}" for name in REPORTED_COLUMNS
    )
    daily_df = (
        _deduplicate_daily_reports(filter_valid_dates(df), is_hot_key)
        .withColumns(forward_filled)
        .selectExpr(
            *LOCATION_DATE_KEY,
            "n_rows",
            *REPORTED_COLUMNS,
            f"{is_filled_sql} AS carried",
        )
    )
    return with_reported_changes(with_active(daily_df), LOCATION_KEY, ["confirmed"])


def _deduplicate_daily_reports(df: DataFrame, is_hot_key: Column) -> DataFrame:
    """Deduplicate by location and date, returning ``n_rows`` and maximum valid counts (``own_*``).

    Most keys are unique, so a hash aggregation would hold nearly every row in its hash table. A
    window instead reuses the sort that the time series already need. Only hot keys, which would
    cause partition skew, are pre-aggregated before the shuffle.
    """
    valid_counts = [
        f"if({name} >= 0, {name}, NULL) AS own_{name}" for name in REPORTED_COLUMNS
    ]
    reports_df = df.selectExpr(*LOCATION_DATE_KEY, "1L AS n_rows", *valid_counts)
    max_counts = {f"own_{name}": F.max(f"own_{name}") for name in REPORTED_COLUMNS}
    agg_exprs = {"n_rows": F.sum("n_rows"), **max_counts}
    preaggregated_df = (
        reports_df.filter(is_hot_key)
        .groupBy(*LOCATION_DATE_KEY)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    # All rows in a window partition tie on date, so each row's frame covers the whole partition.
    day_window = Window.partitionBy(*sort_keys(LOCATION_KEY), "date").orderBy("date")
    return (
        reports_df.filter(~is_hot_key)
        .unionByName(preaggregated_df)
        .repartition(*LOCATION_KEY)
        .select(
            *LOCATION_DATE_KEY,
            *(expr.over(day_window).alias(name) for name, expr in agg_exprs.items()),
            row_number().over(day_window).alias("copy"),
        )
        .filter("copy = 1")
        .drop("copy")
    )
