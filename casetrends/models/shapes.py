"""Compare outbreaks by the shape of their epidemic curves, normalized for size."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    map_keys,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from casetrends.functions.dates import date_literal
from casetrends.operators.clustering import cluster_points
from casetrends.operators.neighbours import nearest_neighbours
from casetrends.operators.snapshots import distinct_dates
from casetrends.reports.locations import location_weekly
from casetrends.schema import LOCATION_KEY
from casetrends.sources.tables import literal_table
from casetrends.workspace import materialize


class Shapes(NamedTuple):
    """Locations with ``total_new_cases`` and a ``shape`` vector, plus the week of each element."""

    locations: DataFrame
    weeks: list[dt.date]


class ShapeClusters(NamedTuple):
    """Cluster assignments per location, and each cluster's size and centroid, one row per week."""

    members: DataFrame
    centres: DataFrame


def curve_shapes(daily_df: DataFrame, min_cases: int = 100) -> Shapes:
    """Compute each week's share of new cases for locations with more than ``min_cases``.

    The vectors cover every week in which any location reported, including excluded locations.
    """
    locations_df = materialize(
        location_weekly(daily_df)
        .groupBy(*LOCATION_KEY)
        .agg(
            F.sum("new_cases").alias("total_new_cases"),
            expr(
                "map_from_entries(collect_list(struct(week_start, new_cases))) AS by_week"
            ),
        )
    )
    reported_weeks_df = locations_df.select(explode(map_keys("by_week")).alias("week"))
    weeks = distinct_dates(reported_weeks_df, "week")
    shape = transform(
        array(*map(date_literal, weeks)).cast("array<date>"),
        lambda week: zeroifnull(try_element_at("by_week", week))
        / col("total_new_cases"),
    )
    eligible_df = locations_df.filter(col("total_new_cases") > min_cases)
    return Shapes(
        eligible_df.select(*LOCATION_KEY, "total_new_cases", shape.alias("shape")),
        weeks,
    )


def similar_curves(shapes: Shapes, k: int = 5) -> DataFrame:
    """Return each location's ``k`` approximate nearest neighbours by curve shape."""
    points_df = shapes.locations.withColumns(
        {"id": struct(*LOCATION_KEY), "vector": col("shape")}
    )
    return nearest_neighbours(points_df, k).selectExpr(
        "id.*",
        "rank",
        "other.country AS other_country",
        "other.province AS other_province",
        "distance",
    )


def curve_shape_clusters(shapes: Shapes, k: int = 8) -> ShapeClusters:
    """Group the locations into ``k`` clusters by curve shape."""
    members_df, centres = cluster_points(shapes.locations, "shape", k)
    centres_df = literal_table(
        members_df.sparkSession,
        [
            (cluster, week, share)
            for cluster, centre in enumerate(centres)
            for week, share in zip(shapes.weeks, centre, strict=True)
        ],
        "cluster int, week_start date, share double",
    )
    sizes_df = members_df.groupBy("cluster").agg(count("*").alias("n_locations"))
    return ShapeClusters(members_df.drop("shape"), sizes_df.join(centres_df, "cluster"))
