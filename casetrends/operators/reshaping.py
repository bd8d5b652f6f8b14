"""Reshape report tables into long and hierarchical formats for charts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, when

from casetrends.schema import LOCATION_KEY

# Grouping columns for each level of the location hierarchy.
LEVELS = {"province": LOCATION_KEY, "country": ("country",), "world": ()}


def unpivot_measures(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str] | Mapping[str, str],
    name: str = "metric",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and measure, keeping nulls.

    Pass a mapping to replace the measures' column names with labels. Counts are widened to doubles
    when mixed with ratios.
    """
    labels = (
        measures
        if isinstance(measures, Mapping)
        else {column: column for column in measures}
    )
    value_cols = [col(column).alias(label) for column, label in labels.items()]
    return df.unpivot(list(id_cols), value_cols, name, value)


def hierarchy_rollup(
    df: DataFrame,
    measures: Sequence[str],
    group_cols: Sequence[str] = (),
    levels: Sequence[str] = tuple(LEVELS),
) -> DataFrame:
    """Sum the measures at each of ``levels`` in one pass, also grouping by ``group_cols``.

    ``level`` holds each row's hierarchy level. Key columns below that level are null.
    """
    level = (
        when(grouping("country") == 1, "world")
        .when(grouping("province") == 1, "country")
        .otherwise("province")
    )
    grouping_sets = [[*group_cols, *LEVELS[name]] for name in levels]
    return (
        df.groupingSets(grouping_sets, *group_cols, *LOCATION_KEY)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
        .select(*group_cols, "level", *LOCATION_KEY, *measures)
    )
