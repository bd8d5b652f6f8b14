"""End-to-end analysis job that builds all report tables and chart datasets from case files."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from casetrends.jobs.ingest import convert_case_files
from casetrends.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean,
    filter_ship_rows,
)
from casetrends.operators.population import build_population_lookup
from casetrends.operators.series import sum_by
from casetrends.operators.snapshots import snapshot
from casetrends.reports import charts, countries, leaderboards, world
from casetrends.schema import TYPED_COLUMNS
from casetrends.sources.commits import replace_output
from casetrends.sources.defaults import default_epidemics, default_overrides
from casetrends.sources.population import read_population
from casetrends.sources.tables import literal_table, read_table_at, write_table
from casetrends.workspace import materialize

MANIFEST_SCHEMA = "dataset string, n_rows bigint, control_total bigint"

# Most datasets are small, so write several concurrently to keep the executors busy.
CONCURRENT_WRITES = 8


@dataclass(frozen=True)
class AnalysisInputs:
    """Input paths for the analysis job.

    ``case_files`` and ``population`` are CSV, or Parquet if the path ends in ``.parquet``. The
    other two are optional Parquet tables that replace the built-in defaults.
    """

    case_files: str
    population: str
    overrides: str | None = None
    past_epidemics: str | None = None


class DatasetSpec(NamedTuple):
    """A dataset's builder function and the column summed for its control total in the manifest."""

    build: Callable[[], DataFrame]
    control: str | None


def run_analysis(
    spark: SparkSession,
    inputs: AnalysisInputs,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each dataset to its own folder in a new commit and return the manifest.

    The manifest is computed from the written files, and rejected lines are stored under
    ``case_lines``. A run atomically replaces the previous output once it completes.
    """
    with replace_output(spark, output_dir) as path:
        ingested = convert_case_files(spark, inputs.case_files, f"{path}/case_lines")
        specs = _build_dataset_specs(
            ingested.accepted.select(*TYPED_COLUMNS),
            *_load_lookup_tables(spark, inputs),
            rules,
        )

        @inheritable_thread_target(spark)
        def write_dataset(name: str) -> DataFrame:
            written_df = write_table(specs[name].build(), f"{path}/{name}")
            if name == "active_heatmap":
                write_table(
                    charts.pivot_active_cases(written_df), f"{path}/{name}_wide"
                )
            return written_df

        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            datasets = dict(zip(specs, pool.map(write_dataset, specs), strict=True))
        return write_table(_build_manifest(spark, datasets, specs), f"{path}/manifest")


def _load_lookup_tables(
    spark: SparkSession, inputs: AnalysisInputs
) -> tuple[DataFrame, DataFrame]:
    """Load the country population lookup and the past epidemics table."""
    overrides_df = (
        read_table_at(spark, inputs.overrides, "population_overrides")
        if inputs.overrides
        else default_overrides(spark)
    )
    past_epidemics_df = (
        read_table_at(spark, inputs.past_epidemics, "past_epidemics")
        if inputs.past_epidemics
        else default_epidemics(spark)
    )
    return (
        build_population_lookup(
            read_population(spark, inputs.population), overrides_df
        ),
        past_epidemics_df,
    )


def _build_dataset_specs(
    typed_df: DataFrame,
    population_df: DataFrame,
    past_epidemics_df: DataFrame,
    rules: CleaningRules,
) -> dict[str, DatasetSpec]:
    """Return the dataset specs by name, slowest first.

    All but three derive from a shared aggregation by country and date.
    """
    cases_df = clean(typed_df, rules)
    totals_df = materialize(countries.country_totals(cases_df))
    daily_df = materialize(countries.country_daily(totals_df))
    latest_df = countries.country_wise(daily_df, population_df)
    day_wise_df = world.day_wise(daily_df)
    world_df = world.world_totals(totals_df)
    comparison_df = world.epidemic_comparison(world_df, past_epidemics_df)
    return {
        "clean_cases": DatasetSpec(lambda: cases_df, "confirmed"),
        "province_treemap": DatasetSpec(
            lambda: charts.province_treemap(cases_df), "value"
        ),
        "ship_latest": DatasetSpec(
            lambda: snapshot(filter_ship_rows(typed_df, rules)).rows, "confirmed"
        ),
        "active_heatmap": DatasetSpec(
            lambda: charts.active_heatmap(daily_df), "active"
        ),
        "new_case_facets": DatasetSpec(
            lambda: charts.new_case_facets(countries.country_changes(totals_df)),
            "new_cases",
        ),
        "new_case_bubbles": DatasetSpec(
            lambda: charts.new_case_bubbles(daily_df), "new_cases"
        ),
        "country_wise": DatasetSpec(lambda: latest_df, "confirmed"),
        "country_leaderboards": DatasetSpec(
            lambda: leaderboards.country_leaderboards(latest_df), "rank"
        ),
        "deaths_vs_confirmed": DatasetSpec(
            lambda: leaderboards.deaths_vs_confirmed(latest_df), "confirmed"
        ),
        "country_daily": DatasetSpec(lambda: daily_df, "confirmed"),
        "country_stacked": DatasetSpec(
            lambda: charts.country_stacked(daily_df), "value"
        ),
        "country_series": DatasetSpec(lambda: charts.country_series(daily_df), "value"),
        "span_gantt": DatasetSpec(
            lambda: charts.span_gantt(countries.epidemic_span(totals_df)), "days"
        ),
        "day_wise": DatasetSpec(lambda: day_wise_df, "confirmed"),
        "daily_panels": DatasetSpec(lambda: charts.daily_panels(day_wise_df), None),
        "cases_over_time": DatasetSpec(
            lambda: charts.status_over_time(world_df), "case_count"
        ),
        "latest_composition": DatasetSpec(
            lambda: charts.latest_composition(world_df), "case_count"
        ),
        "calendar_new_cases": DatasetSpec(
            lambda: charts.with_calendar_position(world.world_new_cases(world_df)),
            "new_cases",
        ),
        "calendar_new_countries": DatasetSpec(
            lambda: charts.with_calendar_position(world.affected_countries(totals_df)),
            "new_countries",
        ),
        "epidemic_comparison": DatasetSpec(lambda: comparison_df, "confirmed"),
        "epidemic_facets": DatasetSpec(
            lambda: charts.epidemic_facets(comparison_df), None
        ),
    }


def _build_manifest(
    spark: SparkSession,
    datasets: Mapping[str, DataFrame],
    specs: Mapping[str, DatasetSpec],
) -> DataFrame:
    """Compute the row count and control total of each written dataset in a single aggregation."""
    zeros_df = literal_table(
        spark, [(name, 0, 0) for name in datasets], MANIFEST_SCHEMA
    )
    metric_dfs = (
        df.select(lit(name), lit(1), expr(specs[name].control or "0"))
        for name, df in datasets.items()
    )
    return sum_by(
        reduce(DataFrame.union, metric_dfs, zeros_df),
        ["dataset"],
        ["n_rows", "control_total"],
    )
