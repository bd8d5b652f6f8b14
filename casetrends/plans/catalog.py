"""Look up and run named queries, and load their SQL equivalents."""

import inspect
import re
from collections.abc import Callable, Iterable
from importlib import import_module
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from casetrends.plans.inputs import open_input
from casetrends.sources.tables import TableSource

Query = Callable[[SparkSession, TableSource], DataFrame]

_QUERY_MODULES = (
    "cases",
    "deliveries",
    "world",
    "countries",
    "leaderboards",
    "charts",
    "locations",
    "quality",
    "updates",
    "streams",
    "models",
)
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class Report(NamedTuple):
    """A report's rows, and the lines and files rejected while loading its input."""

    rows: DataFrame
    rejected: DataFrame


def run_report(
    spark: SparkSession, source: str, query: str, population_path: str | None = None
) -> Report:
    """Run a named query, or a SQL statement that references named queries as views.

    ``source`` is a data directory, case files, or a table ingested from them. For the latter two,
    ``population_path`` supplies the population data needed by per-capita reports.
    """
    tables, rejected = open_input(spark, source, population_path)
    queries = named_queries()
    if query in queries:
        return Report(queries[query](spark, tables), rejected)
    views = queries.keys() & re.findall(r"\w+", query.lower())
    return Report(sql_over_views(spark, tables, views, query), rejected)


def named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"{__package__}.{name}") for name in _QUERY_MODULES
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_over_views(
    spark: SparkSession, data_dir: TableSource, views: Iterable[str], statement: str
) -> DataFrame:
    """Register the queries named in ``views`` as temporary views and run Spark SQL over them."""
    queries = named_queries()
    for name in views:
        queries[name](spark, data_dir).createOrReplaceTempView(name)
    return spark.sql(statement)


def sql_statements() -> dict[str, str]:
    """Return a DuckDB statement over the input tables for each query that has a SQL file.

    A SQL file may select from another by name; its dependencies are prepended as CTEs.
    """
    sql_by_name = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for folder in files(__package__).joinpath("sql").iterdir()
        for entry in folder.iterdir()
    }

    def resolve_ctes(name: str) -> list[str]:
        deps = [
            table
            for table in _TABLE_NAME_PATTERN.findall(sql_by_name[name])
            if table in sql_by_name
        ]
        return list(
            dict.fromkeys(
                [*(cte for table in deps for cte in resolve_ctes(table)), name]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_ctes(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {
        name: build_statement(name) for name in named_queries() if name in sql_by_name
    }
