"""Export reports for downstream tools. Each job reads its output back and returns the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, zeroifnull

from casetrends.operators.reshaping import unpivot_measures
from casetrends.reports import charts, world
from casetrends.sources.case_files import parse_lines, read_lines
from casetrends.sources.commits import replace_output
from casetrends.sources.inbox import inbox_table, list_inbox
from casetrends.sources.json_records import read_json_records, write_json_records
from casetrends.sources.payloads import decode_payloads, encode_payload
from casetrends.sources.sorted_csv import (
    read_in_stored_order,
    write_daily_csv,
    write_sorted_csv,
)
from casetrends.sources.tables import is_parquet_path, write_table
from casetrends.workspace import materialize


def export_json(df: DataFrame, output_dir: str) -> DataFrame:
    """Export rows as JSON records and return them with the raw JSON in a ``record`` column."""
    with replace_output(df.sparkSession, output_dir) as path:
        return _round_trip_json(df, path)


def export_world_totals(
    spark: SparkSession, case_files: str, output_dir: str
) -> DataFrame:
    """Export world totals from case files, including ships, as JSON for the area and bar charts.

    The ``area`` and ``bar`` outputs atomically replace those of the previous run. The result has
    one row per chart, date and measure. Skipped input files are listed in ``unread_files``.
    """
    # Headers and rejected lines have a null date, so they are filtered out with other undated rows.
    totals_df = materialize(
        world.raw_world_totals(parse_lines(read_lines(spark, case_files)))
    )
    area_df = charts.status_over_time(totals_df).toDF("Date", "Case", "Count")
    bar_df = totals_df.select("date", "confirmed", "deaths").toDF(
        "Date", "Confirmed", "Deaths"
    )
    with replace_output(spark, output_dir) as path:
        area_df, bar_df = _round_trip_json(area_df, f"{path}/area"), _round_trip_json(
            bar_df, f"{path}/bar"
        )
        if not is_parquet_path(case_files):
            skipped_df = inbox_table(spark, list_inbox(spark, case_files)).filter(
                "unread IS NOT NULL"
            )
            skip_reasons_df = skipped_df.selectExpr("path", "unread AS reason")
            write_json_records(skip_reasons_df, f"{path}/unread_files")

    bar_df = unpivot_measures(bar_df, ["Date"], ["Confirmed", "Deaths"])
    return (
        area_df.select(lit("area"), "Date", "Case", "Count")
        .union(bar_df.select(lit("bar"), "*"))
        .toDF("chart", "date", "measure", "value")
    )


def publish_chart_payloads(typed_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish the daily world totals, including ships, as one JSON array per chart.

    The stored ``payloads`` are decoded into the ``area`` and ``bar`` tables using the same logic
    as the chart step. Return each chart's JSON text with the count, date range and control total
    of its decoded records.
    """
    totals_df = materialize(world.raw_world_totals(typed_df))
    status_order = array_position(
        lit(["Recovered", "Deaths", "Active"]), col("case_type")
    )
    area_df = encode_payload(
        charts.status_over_time(totals_df), "area", ["date", status_order]
    )
    payloads_df = area_df.union(encode_payload(totals_df, "bar", ["date"]))

    def write_and_summarize(chart: str, control_column: str) -> DataFrame:
        records_df = (
            decode_payloads(written_df, chart)
            .filter("outcome = 'accepted'")
            .drop("outcome")
        )
        return write_table(records_df, f"{path}/{chart}").select(
            lit(chart).alias("chart"),
            count("*").alias("n_records"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            zeroifnull(F.sum(control_column)).alias("control_total"),
        )

    with replace_output(typed_df.sparkSession, output_dir) as path:
        written_df = write_table(payloads_df, f"{path}/payloads")
        summary_df = write_and_summarize("area", "case_count").union(
            write_and_summarize("bar", "confirmed")
        )
    return written_df.select("chart", "json_text").join(summary_df, "chart")


def export_sorted(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_dir: str,
    daily_files: bool = False,
) -> DataFrame:
    """Export a report as sorted CSV files and return its records with their stored positions.

    Setting ``daily_files`` makes sorting cheaper for large series whose first sort key is the date.
    """
    write_csv = write_daily_csv if daily_files else write_sorted_csv
    with replace_output(df.sparkSession, output_dir) as path:
        write_csv(df, order_by, path)
    return read_in_stored_order(df.sparkSession, path, df.schema)


def export_heatmap(country_daily_df: DataFrame, output_dir: str) -> DataFrame:
    """Export active cases by country and date in long and wide format; return the long table."""
    with replace_output(country_daily_df.sparkSession, output_dir) as path:
        long_df = write_table(charts.active_heatmap(country_daily_df), f"{path}/long")
        write_table(charts.pivot_active_cases(long_df), f"{path}/wide")
    return long_df


def _round_trip_json(df: DataFrame, path: str) -> DataFrame:
    write_json_records(df, path)
    return read_json_records(df.sparkSession, path, df.schema)
