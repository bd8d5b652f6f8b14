"""Apply NumPy functions to batches of complete time series.

Intended for the few calculations that iterate within a series. ``applyInPandas`` would call Python
once per location; here one call handles all the locations in an Arrow batch.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casetrends.operators.series import sort_keys


@dataclass(frozen=True)
class SeriesBatch:
    """Complete series stored contiguously, each sorted by date, with their start offsets."""

    rows: pa.RecordBatch
    starts: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of rows in each series."""
        return np.diff(self.starts, append=self.rows.num_rows)

    def values(self, col_name: str) -> np.ndarray:
        """Return a numeric column as a NumPy array."""
        return self.rows[col_name].to_numpy(zero_copy_only=False)

    def days(self) -> np.ndarray:
        """Return the ``date`` column as days since the Unix epoch."""
        return self.rows["date"].cast(pa.int32()).to_numpy()

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-row values within each series, along the last axis."""
        return np.add.reduceat(values, self.starts, axis=-1)

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per series to one value per row."""
        return np.repeat(values, self.lengths)

    def only(self, mask: np.ndarray) -> "SeriesBatch":
        """Return the series selected by a boolean mask."""
        lengths = self.lengths[mask]
        return SeriesBatch(
            self.rows.filter(self.per_row(mask)), np.cumsum(lengths) - lengths
        )


def map_series(
    totals_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[SeriesBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete series.

    ``totals_df`` must have one row per non-null key and date. This bounds a task's memory to one
    Arrow batch plus one series, which has at most one row per calendar day.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, rebatch_by_series(batches, keys))

    sorted_df = totals_df.repartition(*sort_keys(keys)).sortWithinPartitions(
        *sort_keys(keys), "date"
    )
    return sorted_df.mapInArrow(process_partition, schema)


def rebatch_by_series(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[SeriesBatch]:
    """Align sorted batches to series boundaries, buffering the last series until it is complete."""
    pending = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = pa.concat_batches([*pending, batch])
        starts = _find_series_starts(rows, keys)
        if len(starts) > 1:
            yield SeriesBatch(rows.slice(0, starts[-1]), starts[:-1])
        pending = [rows.slice(starts[-1])]
    for rows in pending:
        yield SeriesBatch(rows, np.zeros(1, dtype=np.int64))


def _find_series_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    is_start = np.zeros(batch.num_rows, dtype=bool)
    is_start[0] = True
    for key in keys:
        is_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_start)
