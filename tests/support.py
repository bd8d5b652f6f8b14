"""Helpers for comparing results and for building small inputs."""

import datetime as dt
import io
import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetrends.plans.catalog import sql_statements
from casetrends.schema import TABLE_SCHEMAS, TYPED_SCHEMA
from casetrends.sources.commits import CommitLog
from casetrends.sources.tables import literal_table

FIRST_DAY = dt.date(2020, 1, 6)
CLEAN_SCHEMA = f"{TYPED_SCHEMA}, active bigint"

_STATEMENTS = sql_statements()


def day(number: int) -> dt.date:
    """Return the date ``number`` days after :data:`FIRST_DAY`, which is a Monday."""
    return FIRST_DAY + dt.timedelta(days=number)


def make_cases(
    spark: SparkSession, totals_by_province: Mapping[str, Sequence[int | None]]
) -> DataFrame:
    """Build cleaned case rows from each province's daily confirmed totals; ``None`` skips a day."""
    rows = [
        (province, "Arden", day(offset), int(total), 0, 0, int(total))
        for province, totals in totals_by_province.items()
        for offset, total in enumerate(totals)
        if total is not None
    ]
    return literal_table(spark, rows, CLEAN_SCHEMA)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows as one Parquet file with the schema of an input table."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_folder(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each input table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read the rows of an input table in their stored order."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def get_sql_statement(query_name: str) -> str:
    """Return the DuckDB statement for a named query."""
    return _STATEMENTS[query_name]


def expected(query_name: str, data_dir: str | Path) -> pa.Table:
    """Compute the expected result of a named query by running its reference SQL in DuckDB."""
    return run_sql(get_sql_statement(query_name), data_dir)


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a new session with the given SQL config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def fail_before_commit(after: int = 0) -> AbstractContextManager:
    """Let ``after`` commits succeed, then fail the enclosed job between its next write and commit."""
    return _inject_commit_failure(2 * after)


def fail_after_commit() -> AbstractContextManager:
    """Fail the enclosed job right after its first commit, before it can checkpoint its progress."""
    return _inject_commit_failure(1)


@contextmanager
def _inject_commit_failure(stop: int) -> Iterator[None]:
    """Raise at failpoint ``stop``. Failpoints precede and follow each commit, numbered from 0."""
    original_write = CommitLog.write
    failpoint_counter = itertools.count()

    def maybe_fail() -> None:
        if next(failpoint_counter) == stop:
            raise RuntimeError("stopped by the test")

    @contextmanager
    def write_with_failpoints(commit_log: CommitLog) -> Iterator[str]:
        with original_write(commit_log) as path:
            yield path
            maybe_fail()
        maybe_fail()

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(CommitLog, "write", write_with_failpoints)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister shuffle map outputs, as Spark does when an executor is lost."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run ``job`` and return the Spark metrics for each of its stages."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        job()
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        tracker.getJobInfo, scala_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    # Skipped stages may already have been evicted from the status store.
    return [
        scala_sc.statusStore().lastStageAttempt(sid)
        for sid in stage_ids
        if tracker.getStageInfo(sid)
    ]


def measure_shuffle_write(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[int, int]:
    """Run ``job`` and return the total shuffle records and bytes written across its stages."""
    stages = collect_stage_metrics(spark, job)
    return (
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return list(
        zip(*(column.to_pylist() for column in _sort_table(table).columns), strict=True)
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left, right, rtol=1e-10, atol=1e-10, err_msg=name
            )
        else:
            assert left.equals(right) or left.to_pylist() == right.to_pylist(), name


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first so that rounding error cannot change the order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in fields], null_placement="at_start"
    )
