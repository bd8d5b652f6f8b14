"""Connected-component labelling of occupied grid cells."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor

from casetrends.workspace import materialize

INITIAL_TILE_SIZE = 128
TILE_GROWTH_FACTOR = 16


def label_areas(
    cells_df: DataFrame,
    radius: int,
    first_tile: int = INITIAL_TILE_SIZE,
    growth: int = TILE_GROWTH_FACTOR,
) -> DataFrame:
    """Add ``area_y`` and ``area_x``: the minimum cell of each cell's 8-connected component.

    ``cells_df`` has one row per ``cell_y`` and ``cell_x``, both within ``radius`` of 0. Components
    are first found within square tiles, then merged over progressively larger tiles using only the
    boundary cells of the previous tiles. The number of passes depends on the grid width, not on
    the diameter of a component.
    """
    # Cell ids are row-major. A padding column keeps a row's end from adjoining the next row's start.
    width = 2 * radius + 2
    y = col("cell_y") + radius
    x = col("cell_x") + radius
    cell_id = y.cast("bigint") * width + x
    labelled_df = frontier_df = materialize(
        cells_df.withColumns({"cell": cell_id, "area": cell_id})
    )

    def merge_tile_areas(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        return _merge_connected_areas(tile_pdf, width)

    tile_size = first_tile
    while True:
        area_mapping_df = (
            frontier_df.withColumns(
                {"y": floor(y / tile_size), "x": floor(x / tile_size)}
            )
            .select("y", "x", "cell", "area")
            .groupBy("y", "x")
            .applyInPandas(merge_tile_areas, "area bigint, merged bigint")
        )
        relabelled_df = labelled_df.join(area_mapping_df, "area", "left")
        labelled_df = materialize(
            relabelled_df.withColumn("area", coalesce("merged", "area")).drop("merged")
        )
        if tile_size >= width:
            break
        frontier_df = labelled_df.where(
            (y % tile_size).isin(0, tile_size - 1)
            | (x % tile_size).isin(0, tile_size - 1)
        )
        tile_size *= growth

    return labelled_df.select(
        *cells_df.columns,
        (expr(f"area div {width}") - radius).cast("int").alias("area_y"),
        (col("area") % width - radius).cast("int").alias("area_x"),
    )


def _merge_connected_areas(tile_pdf: pd.DataFrame, width: int) -> pd.DataFrame:
    """Map each area in a tile to the smallest area id connected to it, using union-find."""
    tile_pdf = tile_pdf.sort_values("cell")
    cell_ids = tile_pdf["cell"].to_numpy()
    area_ids, area_idx = np.unique(tile_pdf["area"].to_numpy(), return_inverse=True)

    neighbour_ids = cell_ids[:, None] + np.array([1, width - 1, width, width + 1])
    neighbour_idx = np.minimum(
        np.searchsorted(cell_ids, neighbour_ids), len(cell_ids) - 1
    )
    is_occupied = cell_ids[neighbour_idx] == neighbour_ids
    left = area_idx[np.nonzero(is_occupied)[0]]
    right = area_idx[neighbour_idx[is_occupied]]

    root = np.arange(len(area_ids))
    while (root[left] != root[right]).any():
        edge_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"area": area_ids, "merged": area_ids[root]})
