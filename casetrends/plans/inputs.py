"""Load and prepare the inputs shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from casetrends.jobs.ingest import convert_case_files, read_ingested
from casetrends.operators.cleaning import clean, with_integer_counts
from casetrends.operators.population import build_population_lookup
from casetrends.reports.countries import country_totals
from casetrends.reports.locations import location_totals
from casetrends.schema import TABLE_SCHEMAS, TYPED_COLUMNS
from casetrends.sources.case_files import PARSED_SCHEMA, REJECTED_COLUMNS
from casetrends.sources.commits import CommitLog
from casetrends.sources.defaults import default_epidemics, default_overrides
from casetrends.sources.folders import Folder
from casetrends.sources.population import read_population
from casetrends.sources.tables import TableSource, literal_table, read_table
from casetrends.workspace import scratch_folder


def open_input(
    spark: SparkSession, source: str, population_path: str | None = None
) -> tuple[TableSource, DataFrame]:
    """Return the input tables for ``source``, along with its rejected lines and files.

    A path containing any input table is a data directory, and one with commits is an ingested
    table. Anything else is treated as case files and parsed once into the shared scratch directory.
    """
    table_names = {
        name.removesuffix(".parquet")
        for name in Folder(spark, source).names("*.parquet")
    }
    if table_names & TABLE_SCHEMAS.keys():
        return source, literal_table(spark, [], PARSED_SCHEMA).select(*REJECTED_COLUMNS)
    if CommitLog(spark, source).count():
        accepted, rejected = read_ingested(spark, source)
    else:
        accepted, rejected = convert_case_files(
            spark, source, scratch_folder(spark, "case-lines")
        )

    tables = {
        "case_reports": accepted.select(*TYPED_COLUMNS),
        "population_overrides": default_overrides(spark),
        "past_epidemics": default_epidemics(spark),
    }
    if population_path:
        tables["country_population"] = read_population(spark, population_path)
    return tables, rejected


def counted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case reports with integer counts. Dates are not parsed yet."""
    return with_integer_counts(read_table(spark, data_dir, "case_reports"))


def cleaned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned case reports. Dates are not parsed yet."""
    return clean(counted_reports(spark, data_dir))


def country_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cleaned reports by country and date."""
    return country_totals(cleaned_reports(spark, data_dir))


def location_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cleaned reports by location and date."""
    return location_totals(cleaned_reports(spark, data_dir))


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's population with overrides applied."""
    return build_population_lookup(
        read_table(spark, data_dir, "country_population"),
        read_table(spark, data_dir, "population_overrides"),
    )
