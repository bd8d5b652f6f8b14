"""Compute growth rates and doubling times of confirmed cases per location."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    exp,
    log,
    regr_r2,
    regr_slope,
    when,
)

from casetrends.operators.batches import SeriesBatch, map_series
from casetrends.operators.series import total_by_day
from casetrends.operators.snapshots import snapshot
from casetrends.reports.locations import drop_missing_country
from casetrends.schema import LOCATION_KEY, LOCATION_DATE_KEY


def growth_rate_fit(
    cases: DataFrame, days: int = 14, horizon: int = 7, min_days: int = 3
) -> DataFrame:
    """Fit a log-linear trend to each location's confirmed total over the last ``days``.

    ``growth_rate`` is the slope per day, and ``projected`` is the total extrapolated to
    ``horizon`` days after the latest date. Days without cases are skipped. A constant total has
    no variance to explain, so its ``r_squared`` is null.
    """
    recent_cases, latest_date = snapshot(drop_missing_country(cases), range(days))
    daily_totals = total_by_day(recent_cases, LOCATION_KEY, ["confirmed"]).filter(
        "confirmed > 0"
    )
    y = log("confirmed")
    x = datediff("date", latest_date)
    has_variance = F.min("confirmed") < F.max("confirmed")
    slope = when(has_variance, regr_slope(y, x)).otherwise(0.0)
    return (
        daily_totals.groupBy(*LOCATION_KEY)
        .agg(
            count("*").cast("int").alias("n_days"),
            slope.alias("growth_rate"),
            when(has_variance, regr_r2(y, x)).alias("r_squared"),
            exp(avg(y) + slope * (horizon - avg(x))).alias("projected"),
        )
        .filter(col("n_days") >= min_days)
    )


def doubling_days(totals: DataFrame, min_confirmed: int = 100) -> DataFrame:
    """Compute the doubling time for each day with a total above ``min_confirmed``.

    This is the number of days since the total was last positive and at most half its current value.
    Totals can decrease, so the latest such date is used rather than the first crossing. A window or
    self-join would compare every day with every earlier one.
    """
    half_dates = map_series(
        totals.select(*LOCATION_DATE_KEY, "confirmed").filter("confirmed > 0"),
        LOCATION_KEY,
        partial(_with_half_date, min_confirmed=min_confirmed),
        "country string, province string, date date, confirmed bigint, half_date date",
    )
    return half_dates.withColumn("days", datediff("date", "half_date"))


def _with_half_date(batch: SeriesBatch, min_confirmed: int) -> pa.RecordBatch:
    """Add ``half_date`` by vectorized binary lifting, skipping runs above half the row's total."""
    confirmed = batch.values("confirmed")
    # sparse_table[n][i] is the minimum total over the 2**n rows ending at row i.
    sparse_table = [confirmed]
    while 2 ** len(sparse_table) < batch.lengths.max():
        sparse_table.append(
            np.minimum(
                sparse_table[-1],
                np.roll(sparse_table[-1], 2 ** (len(sparse_table) - 1)),
            )
        )

    row_indices = np.flatnonzero(confirmed > min_confirmed)
    threshold = confirmed[row_indices] // 2
    starts = batch.per_row(batch.starts)[row_indices]
    cursor = row_indices - 1
    for level, range_min in reversed(list(enumerate(sparse_table))):
        cursor -= 2**level * (
            (cursor - 2**level + 1 >= starts) & (range_min[cursor] > threshold)
        )

    half_dates = batch.rows["date"].take(pa.array(cursor, mask=cursor < starts))
    return batch.rows.take(row_indices).append_column("half_date", half_dates)
