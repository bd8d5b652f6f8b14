"""Correct drops and spikes in cumulative totals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lead, least

from casetrends.functions.vectors import middle_of
from casetrends.operators.batches import SeriesBatch, map_series
from casetrends.operators.series import series_window
from casetrends.schema import LOCATION_KEY, LOCATION_DATE_KEY


def monotone_curve_repair(totals: DataFrame) -> DataFrame:
    """Add ``repaired``, the isotonic (non-decreasing) least-squares fit to ``confirmed``."""
    return map_series(
        totals.select(*LOCATION_DATE_KEY, "confirmed"),
        LOCATION_KEY,
        _pool_adjacent_violators,
        "country string, province string, date date, confirmed bigint, repaired double",
    )


def _pool_adjacent_violators(batch: SeriesBatch) -> pa.RecordBatch:
    """Merge adjacent blocks until their means strictly increase, vectorized across all series."""
    sums = batch.values("confirmed").astype(np.float64)
    sizes = np.ones(len(sums), dtype=np.int64)
    is_series_start = np.zeros(len(sums), dtype=bool)
    is_series_start[batch.starts] = True
    while True:
        means = sums / sizes
        block_starts = np.flatnonzero(is_series_start | (means > np.roll(means, 1)))
        if len(block_starts) == len(means):
            return batch.rows.append_column(
                "repaired", pa.array(np.repeat(means, sizes))
            )
        sums = np.add.reduceat(sums, block_starts)
        sizes = np.add.reduceat(sizes, block_starts)
        is_series_start = is_series_start[block_starts]


def with_rolling_median(totals: DataFrame, col_name: str = "confirmed") -> DataFrame:
    """Add ``steady``, the centred five-row rolling median of ``col_name``.

    An increasing series equals its rolling median, so this changes only outliers lasting a day or
    two, such as a missing count recorded as 0, a duplicate report or a typo. Each end of a series
    is padded with the median of the three rows at that end.
    """
    window = series_window(LOCATION_KEY)
    current = col(col_name)
    shifted = {offset: lead(current, offset).over(window) for offset in (-2, -1, 1, 2)}
    totals = totals.withColumns(
        {f"near{offset + 2}": column for offset, column in shifted.items()}
    )
    lag2, lag1, lead1, lead2 = (col(f"near{offset + 2}") for offset in shifted)

    padding = middle_of(
        coalesce(lag1, lead2, current), current, coalesce(lead1, lag2, current)
    )
    a, b, c, d = (coalesce(column, padding) for column in (lag2, lag1, lead1, lead2))
    # The minimum and maximum of four values cannot be the median of five.
    inner_low = greatest(least(a, b), least(c, d))
    inner_high = least(greatest(a, b), greatest(c, d))
    output_cols = dict.fromkeys([*LOCATION_DATE_KEY, "confirmed", col_name])
    return totals.select(
        *output_cols, middle_of(inner_low, current, inner_high).alias("steady")
    )
