"""SparkSession factory with default settings tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect results, so the library also works with an existing session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "casetrends", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the default settings, overridden by ``settings``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
