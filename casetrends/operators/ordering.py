"""Ordered window calculations for groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from casetrends.workspace import materialize

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


def scan_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    *,
    running: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    split_groups: bool = True,
) -> DataFrame:
    """Add the per-group row number as ``position``, without shuffling a whole group to one task.

    ``running``, ``previous`` and ``following`` map output column names to the source columns for
    a running sum, lag and lead respectively. ``order_cols`` must have no ties within a group, and
    summed columns must not contain nulls. If ``group_cols`` is empty, the table is one group.

    The table is range-partitioned into evenly sized partitions, and the windows run within each.
    Values carried across partition boundaries are then joined from a summary with at most two rows
    per partition, which is always small enough to broadcast. If all groups are known to be small,
    disable ``split_groups`` to use a plain window.
    """
    running, previous, following = running or {}, previous or {}, following or {}

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            "position": row_number().over(window).cast("bigint"),
            **{
                name: F.sum(source).over(running_window)
                for name, source in running.items()
            },
            **{name: lag(source).over(window) for name, source in previous.items()},
            **{name: lead(source).over(window) for name, source in following.items()},
        }

    if not split_groups:
        return df.withColumns(
            build_window_columns(Window.partitionBy(*group_cols).orderBy(*order_cols))
        )

    partitioned_df = _range_partition(df, group_cols, order_cols)
    partitioned_df = partitioned_df.withColumn(
        "_group", struct(*group_cols) if group_cols else lit(0)
    )
    local_window = Window.partitionBy(*reversed(group_cols), "_slice").orderBy("_row")
    # Hash partitioning on ``_slice`` would send several ranges to one task and leave others idle.
    aligned_df = partitioned_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), "_slice"
    )
    windowed_df = aligned_df.withColumns(build_window_columns(local_window))

    carry_df = _compute_partition_carry(
        _boundary_group_rows(partitioned_df) if group_cols else partitioned_df,
        running,
        previous,
        following,
    )
    output_exprs = {
        name: f"{name} + coalesce(_carry.{name}, 0)" for name in ("position", *running)
    }
    for boundary, names in (("_first_row", previous), ("_last_row", following)):
        output_exprs |= {
            name: f"if(_row = _carry.{boundary}, _carry.{name}, {name})"
            for name in names
        }
    return (
        windowed_df.join(broadcast(carry_df), ["_slice", "_group"], "left")
        .withColumns({name: expr(sql) for name, sql in output_exprs.items()})
        .select(*df.columns, *output_exprs)
    )


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and tag each with its partition id, ``_slice``, and an ascending ``_row`` id.

    Range boundaries are sampled, so the result is checkpointed to keep the ids stable across reads.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    tagged_df = materialize(sorted_df.withColumn("_row", monotonically_increasing_id()))
    return tagged_df.withColumn("_slice", shiftright("_row", _ROW_BITS).cast("int"))


def _boundary_group_rows(partitioned_df: DataFrame) -> DataFrame:
    """Keep the groups that may span partitions: those containing a partition's first row."""
    boundary_groups_df = partitioned_df.filter(
        col("_row") % 2**_ROW_BITS == 0
    ).select("_group")
    return partitioned_df.join(broadcast(boundary_groups_df), "_group", "left_semi")


def _compute_partition_carry(
    partitioned_df: DataFrame,
    running: Mapping[str, str],
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    """Compute, per group and partition, the offsets and lag/lead values from other partitions."""
    summary_df = partitioned_df.groupBy("_group", "_slice").agg(
        F.min("_row").alias("_first_row"),
        F.max("_row").alias("_last_row"),
        count("*").alias("position"),
        *(F.sum(source).alias(name) for name, source in running.items()),
        *(max_by(source, "_row").alias(name) for name, source in previous.items()),
        *(min_by(source, "_row").alias(name) for name, source in following.items()),
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry = struct(
        "_first_row",
        "_last_row",
        *(
            F.sum(name).over(preceding_window).alias(name)
            for name in ("position", *running)
        ),
        *(lag(name).over(group_window).alias(name) for name in previous),
        *(lead(name).over(group_window).alias(name) for name in following),
    )
    return summary_df.select("_slice", "_group", carry.alias("_carry"))
