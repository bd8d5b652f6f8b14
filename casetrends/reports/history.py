"""Point-in-time reports: report version history and world totals by vintage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    explode,
    expr,
    lead,
    lit,
)

from casetrends.operators.dating import filter_valid_dates
from casetrends.operators.ordering import scan_in_order
from casetrends.operators.series import sum_by
from casetrends.operators.skew import has_hot_key
from casetrends.operators.updates import ISSUE_ORDER, winning_updates
from casetrends.reports.locations import drop_missing_country
from casetrends.schema import LOCATION_DATE_KEY, REPORTED_COLUMNS

_VINTAGE_MEASURES = ("n_locations", "confirmed", "deaths")


def report_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per update to a location and date."""
    updates = updates.select(*LOCATION_DATE_KEY, *ISSUE_ORDER, *REPORTED_COLUMNS)
    is_skewed = has_hot_key(updates, LOCATION_DATE_KEY)
    versions = scan_in_order(
        (updates if is_skewed else updates.repartition(*LOCATION_DATE_KEY)).distinct(),
        ["province", "country", "date"],
        ISSUE_ORDER,
        previous={"previous_confirmed": "confirmed"},
        following={"valid_to": "issued_at"},
        split_groups=is_skewed,
    )
    return versions.selectExpr(
        "update_id",
        *LOCATION_DATE_KEY,
        "int(position) AS version",
        "issued_at AS valid_from",
        "valid_to",
        *REPORTED_COLUMNS,
        "confirmed - previous_confirmed AS confirmed_change",
    )


def world_totals_by_vintage(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute daily world totals as of the end of each day on which updates were issued.

    To avoid rebuilding the table per vintage, each row version emits a positive delta at its
    first vintage and a negative delta at the vintage that supersedes it. The deltas are
    aggregated per date and vintage, then summed cumulatively.
    """
    updates = updates.withColumn("vintage", col("issued_at").cast("date"))
    versions = _corrected_versions(updates).unionByName(
        _original_versions(cases, updates), allowMissingColumns=True
    )
    deltas = (
        sum_by(versions, ["date", "valid_from", "valid_to"], _VINTAGE_MEASURES)
        .selectExpr("*", "stack(2, valid_from, 1, valid_to, -1) AS (since, sign)")
        .filter("sign = 1 OR since IS NOT NULL")
        .groupBy("date", "since")
        .agg(*(expr(f"sum(sign * {name}) AS {name}") for name in _VINTAGE_MEASURES))
    )
    vintage_window = Window.partitionBy("date").orderBy(asc_nulls_first("since"))
    running_totals = {
        name: F.sum(name).over(vintage_window) for name in _VINTAGE_MEASURES
    }
    return (
        deltas.withColumns(
            {**running_totals, "until": lead("since").over(vintage_window)}
        )
        .withColumn("vintages", updates.agg(collect_set("vintage")).scalar())
        .withColumn("vintage", explode("vintages"))
        .filter(
            "(since IS NULL OR vintage >= since) AND (until IS NULL OR vintage < until)"
        )
        .select("vintage", "date", *_VINTAGE_MEASURES)
    )


def _original_versions(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the original totals per location and date, valid until the first update.

    The update keys are unioned into the aggregation as rows with null counts to avoid a join.
    """
    reports = filter_valid_dates(drop_missing_country(cases)).select(
        *LOCATION_DATE_KEY, "confirmed", "deaths"
    )
    return (
        reports.unionByName(
            updates.select(*LOCATION_DATE_KEY, "vintage"), allowMissingColumns=True
        )
        .groupBy(*LOCATION_DATE_KEY)
        .agg(
            F.min("vintage").alias("valid_to"),
            lit(1).alias("n_locations"),
            F.sum("confirmed").alias("confirmed"),
            F.sum("deaths").alias("deaths"),
        )
        .filter("confirmed IS NOT NULL")
        .select("date", "valid_to", *_VINTAGE_MEASURES)
    )


def _corrected_versions(updates: DataFrame) -> DataFrame:
    """Return the latest update per location, date and vintage, valid until superseded."""
    vintage_window = Window.partitionBy(*LOCATION_DATE_KEY).orderBy("vintage")
    return winning_updates(updates, [*LOCATION_DATE_KEY, "vintage"]).select(
        "date",
        col("vintage").alias("valid_from"),
        lead("vintage").over(vintage_window).alias("valid_to"),
        lit(1).alias("n_locations"),
        "confirmed",
        "deaths",
    )
