"""Queries that ingest raw files and payloads, or export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from casetrends.jobs import analysis, exports, ingest
from casetrends.plans.catalog import run_report
from casetrends.plans.inputs import cleaned_reports, counted_reports
from casetrends.plans.locations import location_wise
from casetrends.plans.world import raw_status_over_time
from casetrends.reports import deliveries
from casetrends.reports.locations import preaggregate_hot_locations, location_daily
from casetrends.schema import LOCATION_KEY
from casetrends.sources import json_records
from casetrends.sources.case_files import downcast_line_numbers
from casetrends.sources.tables import read_table, table_path
from casetrends.workspace import scratch_folder

LOCATION_OVERVIEW_SQL = """
    WITH series AS (
        SELECT country, province, count(*) AS n_days, sum(new_cases) AS total_new_cases,
               max(date) AS last_date, max_by(confirmed, date) AS confirmed,
               max_by(deaths, date) AS deaths
        FROM location_daily GROUP BY ALL
    ),
    repeats AS (SELECT country, province, count(*) AS n FROM repeated_report_keys GROUP BY ALL),
    revisions AS (SELECT country, province, count(*) AS n FROM downward_revisions GROUP BY ALL),
    gaps AS (SELECT country, province, sum(days) AS n FROM reporting_gaps GROUP BY ALL)
    SELECT series.*, zeroifnull(repeats.n) AS n_repeated_days,
           zeroifnull(revisions.n) AS n_revisions, zeroifnull(gaps.n) AS missing_days, growth_rate
    FROM series
    LEFT JOIN repeats USING (country, province)
    LEFT JOIN revisions USING (country, province)
    LEFT JOIN gaps USING (country, province)
    LEFT JOIN growth_rate_fit USING (country, province)
"""


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the case files and return the output manifest."""
    inputs = analysis.AnalysisInputs(
        case_files=table_path(data_dir, "case_files"),
        population=table_path(data_dir, "country_population"),
        overrides=table_path(data_dir, "population_overrides"),
        past_epidemics=table_path(data_dir, "past_epidemics"),
    )
    return analysis.run_analysis(spark, inputs, scratch_folder(spark, "analysis"))


def world_totals_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the case files' global daily totals as JSON for two charts, and read them back."""
    source = table_path(data_dir, "case_files")
    return exports.export_world_totals(
        spark, source, scratch_folder(spark, "world-totals")
    )


def case_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the case files into a typed table, quarantining malformed lines."""
    source = table_path(data_dir, "case_files")
    result = ingest.ingest_case_files(
        spark, source, scratch_folder(spark, "case-lines")
    )
    return downcast_line_numbers(result.accepted)


def case_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each case file's header, accepted and rejected lines, invalid values and duplicates."""
    return deliveries.case_files_audit(read_table(spark, data_dir, "case_files"))


def case_files_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each province's series, data quality and growth directly from the case files."""
    return run_report(
        spark, table_path(data_dir, "case_files"), LOCATION_OVERVIEW_SQL
    ).rows


def chart_payload_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the global daily totals as one JSON array per chart, and parse each back."""
    output_dir = scratch_folder(spark, "charts")
    return exports.publish_chart_payloads(counted_reports(spark, data_dir), output_dir)


def area_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the area chart's JSON payloads into a typed table."""
    return _ingest_chart_payloads(spark, data_dir, "area")


def bar_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bar charts' JSON payloads into a typed table."""
    return _ingest_chart_payloads(spark, data_dir, "bar")


def to_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each area chart row as a JSON object. The totals include ships."""
    return json_records.to_json_records(raw_status_over_time(spark, data_dir))


def location_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest report per location as JSON, and read back its most error-prone fields."""
    report = location_wise(spark, data_dir)
    exported = exports.export_json(report, scratch_folder(spark, "locations"))
    return exported.select(
        *LOCATION_KEY,
        "confirmed",
        "deaths_per_100_recovered",
        "week_pct_increase",
        "record"
    )


def sorted_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all province series as daily CSV files, most cases first, and read them back."""
    order = ["date", desc("confirmed"), *LOCATION_KEY]
    output_dir = scratch_folder(spark, "sorted-series")
    # Sums and daily changes share one shuffle. Range partitioning would need a scan to find bounds.
    cases = preaggregate_hot_locations(cleaned_reports(spark, data_dir)).repartition(
        *LOCATION_KEY
    )
    return exports.export_sorted(
        location_daily(cases), order, output_dir, daily_files=True
    )


def _ingest_chart_payloads(spark: SparkSession, data_dir: str, chart: str) -> DataFrame:
    payloads = read_table(spark, data_dir, "chart_payloads")
    return ingest.ingest_payloads(
        payloads, chart, scratch_folder(spark, chart)
    ).accepted
