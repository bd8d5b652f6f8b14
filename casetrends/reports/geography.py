"""Spatial distribution of active cases, independent of administrative boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from casetrends.operators.grid import label_areas
from casetrends.operators.snapshots import snapshot


def outbreak_areas(cases: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Group grid cells with active cases on the latest date into contiguous areas.

    ``cases`` holds cleaned rows with ``lat`` and ``lon``; out-of-range coordinates are excluded.
    Each area is identified by its minimum cell and does not wrap across the antimeridian.
    """
    cells = (
        snapshot(cases)
        .rows.filter(
            "active > 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
        )
        .groupBy(
            floor(col("lat") * cells_per_degree).cast("int").alias("cell_y"),
            floor(col("lon") * cells_per_degree).cast("int").alias("cell_x"),
        )
        .agg(F.sum("active").alias("active"))
    )
    labelled_cells = label_areas(cells, radius=180 * cells_per_degree)
    area_totals = labelled_cells.groupBy("area_y", "area_x").agg(
        count("*").alias("area_cells"), F.sum("active").alias("area_active")
    )
    return labelled_cells.join(area_totals, ["area_y", "area_x"]).select(
        *labelled_cells.columns, "area_cells", "area_active"
    )
