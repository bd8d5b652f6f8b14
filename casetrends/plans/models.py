"""Queries for fitting, forecasting and clustering province case curves."""

from pyspark.sql import DataFrame, SparkSession

from casetrends.jobs.models import (
    publish_clusters,
    publish_forecast,
    publish_imputation,
)
from casetrends.models import (
    forecast,
    growth,
    imputation,
    repair,
    saturation,
    shapes,
    waves,
)
from casetrends.plans.inputs import cleaned_reports, counted_reports, location_sums
from casetrends.plans.locations import location_daily
from casetrends.workspace import scratch_folder


def doubling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the doubling time in days for each province and date above 100 cases."""
    return growth.doubling_days(location_sums(spark, data_dir))


def growth_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exponential growth to each province's last two weeks and project one week ahead."""
    return growth.growth_rate_fit(cleaned_reports(spark, data_dir))


def monotone_curve_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's confirmed totals with the closest non-decreasing series."""
    return repair.monotone_curve_repair(location_sums(spark, data_dir))


def saturation_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an S-curve per province and return its final size, inflection point and reliability."""
    return saturation.saturation_curve_fit(location_sums(spark, data_dir))


def wave_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each province's series into waves, each with a start, peak, end and size."""
    return waves.wave_segmentation(location_sums(spark, data_dir))


def similar_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each province's five nearest neighbours by outbreak curve shape."""
    return shapes.similar_curves(shapes.curve_shapes(location_daily(spark, data_dir)))


def curve_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign provinces to eight clusters by curve shape. Also writes centroids and sizes."""
    return publish_clusters(
        location_daily(spark, data_dir), scratch_folder(spark, "clusters")
    )


def next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the held-out last week for each province. Also writes evaluation metrics."""
    return publish_forecast(
        cleaned_reports(spark, data_dir), scratch_folder(spark, "forecast")
    )


def coming_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the week after the latest date for each province, training on all weeks."""
    cases = cleaned_reports(spark, data_dir)
    return forecast.next_week_forecast(cases, held_out_weeks=0).drop("actual_rise")


def recovered_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and held-out recovered counts. Also writes error metrics."""
    output_dir = scratch_folder(spark, "imputation")
    return publish_imputation(counted_reports(spark, data_dir), output_dir).drop(
        "baseline"
    )


def hidden_active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active cases in rows with no recovered count, per country and date."""
    return imputation.hidden_active_cases(counted_reports(spark, data_dir))
