"""Chart datasets that any plotting tool can render without further computation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    row_number,
    try_divide,
    weekday,
    when,
)

from casetrends.functions.dates import week_column
from casetrends.operators.ordering import scan_in_order
from casetrends.operators.ranking import with_country_position
from casetrends.operators.reshaping import hierarchy_rollup, unpivot_measures
from casetrends.operators.series import RATIOS
from casetrends.operators.snapshots import distinct_dates, snapshot
from casetrends.schema import LOCATION_KEY
from casetrends.workspace import materialize

STATUS_LABELS = {"recovered": "Recovered", "deaths": "Deaths", "active": "Active"}
SERIES_METRICS = ("confirmed", "deaths", "new_cases")
TREEMAP_METRICS = ("confirmed", "deaths")
PANELS = {
    "totals": ("confirmed", "deaths"),
    "ratios": tuple(RATIOS),
    "spread": ("new_cases", "n_countries"),
}


def status_over_time(world_totals: DataFrame) -> DataFrame:
    """Unpivot each date's recovered, death and active counts for an area chart."""
    return unpivot_measures(
        world_totals, ["date"], STATUS_LABELS, "case_type", "case_count"
    )


def latest_composition(world_totals: DataFrame) -> DataFrame:
    """Return the latest recovered, death and active counts with their shares of the total."""
    latest = world_totals.orderBy(desc("date")).limit(1)
    latest = latest.withColumn("total", expr("recovered + deaths + active"))
    long_df = unpivot_measures(
        latest, ["date", "total"], STATUS_LABELS, "case_type", "case_count"
    )
    return long_df.select(
        "case_type",
        "date",
        "case_count",
        try_divide("case_count", "total").alias("share"),
    )


def daily_panels(world_daily: DataFrame) -> DataFrame:
    """Unpivot the daily world metrics and label each with its chart panel."""
    panel = coalesce(
        *(when(col("metric").isin(*metrics), name) for name, metrics in PANELS.items())
    )
    panel_metrics = [metric for metrics in PANELS.values() for metric in metrics]
    return unpivot_measures(world_daily, ["date"], panel_metrics).select(
        panel.alias("panel"), "*"
    )


def with_calendar_position(daily: DataFrame, year: int | None = None) -> DataFrame:
    """Add each date's year, week and weekday grid position, optionally filtering to ``year``."""
    calendar_df = daily.select(
        "date",
        F.year("date").alias("year"),
        week_column(col("date")).alias("week_column"),
        weekday("date").alias("weekday"),
        *(name for name in daily.columns if name != "date"),
    )
    return calendar_df if year is None else calendar_df.filter(col("year") == year)


def epidemic_facets(comparison: DataFrame) -> DataFrame:
    """Unpivot the epidemic comparison to one row per epidemic and measure."""
    measures = ["confirmed", "deaths", "mortality"]
    return unpivot_measures(comparison, ["epidemic", "is_current"], measures)


def country_series(
    daily: DataFrame, metrics: Sequence[str] = SERIES_METRICS
) -> DataFrame:
    """Build line chart data with one series per metric and country."""
    long_df = unpivot_measures(daily, ["country", "date"], metrics)
    return long_df.select("metric", "country", "date", "value")


def country_stacked(
    daily: DataFrame, metrics: Sequence[str] = SERIES_METRICS
) -> DataFrame:
    """Compute stacked bar segment bounds per date and metric, ordered by country name."""
    stack_window = Window.partitionBy("date", "metric").orderBy("country")
    return (
        country_series(daily, metrics)
        .withColumn("band_end", F.sum("value").over(stack_window))
        .withColumn("band_start", expr("band_end - value"))
        .select("metric", "date", "country", "value", "band_start", "band_end")
    )


def latest_hierarchy(
    cases: DataFrame, metrics: Sequence[str] = TREEMAP_METRICS
) -> DataFrame:
    """Roll up the latest date's cleaned rows into province totals and country subtotals."""
    latest = snapshot(cases).rows.filter("country IS NOT NULL")
    return hierarchy_rollup(latest, metrics, levels=["province", "country"])


def province_treemap(
    cases: DataFrame, metrics: Sequence[str] = TREEMAP_METRICS
) -> DataFrame:
    """Build treemap nodes for the latest date, ranking siblings by descending value."""
    nodes = unpivot_measures(
        latest_hierarchy(cases, metrics), ["level", *LOCATION_KEY], metrics
    )
    nodes = nodes.withColumn("parent", expr("if(level = 'province', country, NULL)"))
    ranked = scan_in_order(nodes, ["metric", "parent"], [desc("value"), *LOCATION_KEY])
    return ranked.select(
        "metric", "level", *LOCATION_KEY, "value", col("position").cast("int")
    )


def new_case_bubbles(daily: DataFrame) -> DataFrame:
    """Build bubble chart data for days with new cases, numbering countries by descending name."""
    bubbles = daily.filter("new_cases > 0").select("country", "date", "new_cases")
    return with_country_position(bubbles, desc("country"))


def new_case_facets(changes: DataFrame, n_columns: int = 4) -> DataFrame:
    """Return unadjusted daily changes with each country's facet grid position, in name order."""
    columns = ["country", "date", "new_cases", "new_deaths"]
    index = col("country_position") - 1
    return with_country_position(changes.select(*columns), asc("country")).select(
        *columns,
        (floor(index / n_columns) + 1).cast("int").alias("grid_row"),
        (index % n_columns + 1).alias("grid_col"),
    )


def active_heatmap(daily: DataFrame) -> DataFrame:
    """Return active cases for every country and reported date, with null for missing reports.

    The date array exploded for each country is bounded by the number of calendar days.
    """
    cells = materialize(daily.select("country", "date", "active"))
    dates = cells.agg(collect_set("date")).scalar()
    grid = cells.select("country").distinct().withColumn("dates", dates)
    return grid.select("country", explode("dates").alias("date")).join(
        cells, ["country", "date"], "left"
    )


def pivot_active_cases(cells: DataFrame) -> DataFrame:
    """Pivot the heatmap to one row per country and one column per date, in ascending order."""
    dates = [date.isoformat() for date in distinct_dates(cells)]
    return cells.groupBy("country").pivot("date", dates).sum("active")


def span_gantt(spans: DataFrame) -> DataFrame:
    """Build one Gantt row per country, ranked by ascending duration with open spans last."""
    # An unpartitioned window is safe: there is one row per country, regardless of province count.
    duration_window = Window.orderBy(asc_nulls_last("days"), "country")
    return spans.select(
        "country",
        col("country").alias("task"),
        "start_date",
        "finish_date",
        "days",
        row_number().over(duration_window).alias("position"),
    )
