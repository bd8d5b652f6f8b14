"""Run the models and write their results along with the data needed to evaluate them."""

import logging

from pyspark.sql import DataFrame

from casetrends.models.forecast import forecast_scores, next_week_forecast
from casetrends.models.imputation import imputation_scores, recovered_imputation
from casetrends.models.shapes import curve_shape_clusters, curve_shapes
from casetrends.sources.commits import replace_output
from casetrends.sources.tables import write_table

logger = logging.getLogger(__name__)


def publish_forecast(cases_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the held-out week's ``forecast`` and its ``scores``; return the forecast."""
    with replace_output(cases_df.sparkSession, output_dir) as path:
        forecast_df = write_table(next_week_forecast(cases_df), f"{path}/forecast")
        _log_scores(forecast_scores(forecast_df), path)
    return forecast_df


def publish_imputation(typed_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``estimates`` of recovered counts and their ``scores``; return the estimates."""
    with replace_output(typed_df.sparkSession, output_dir) as path:
        estimates_df = write_table(recovered_imputation(typed_df), f"{path}/estimates")
        _log_scores(imputation_scores(estimates_df), path)
    return estimates_df


def publish_clusters(location_daily_df: DataFrame, output_dir: str) -> DataFrame:
    """Cluster the curve shapes and return the cluster assignments.

    Cluster centres and sizes are written to ``centres``, and assignments to ``members``.
    """
    assignments_df, centres_df = curve_shape_clusters(curve_shapes(location_daily_df))
    with replace_output(assignments_df.sparkSession, output_dir) as path:
        write_table(centres_df, f"{path}/centres")
        return write_table(assignments_df, f"{path}/members")


def _log_scores(scores_df: DataFrame, path: str) -> None:
    written_df = write_table(scores_df, f"{path}/scores")
    if logger.isEnabledFor(logging.INFO):
        logger.info("Held-out scores in %s: %s", path, written_df.first().asDict())
