"""Tests for query plan scalability: shuffles, pushdown, skew handling and broadcasts."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from casetrends.jobs.ingest import ingest_case_files
from casetrends.models.imputation import recovered_imputation
from casetrends.operators.skew import has_hot_key, join_skewed
from casetrends.operators.snapshots import snapshot
from casetrends.plans.catalog import named_queries
from casetrends.plans.inputs import cleaned_reports
from casetrends.schema import LOCATION_KEY
from casetrends.sources.tables import write_table
from casetrends.workspace import (
    CHECKPOINT_DIR_KEY,
    broadcast_if_small,
    materialize,
    shared_folder,
)
from tests.odd_rows import HEADER
from tests.support import (
    assert_same_table,
    expected,
    final_plan,
    simulate_shuffle_loss,
    session_with_settings,
)

QUERIES = named_queries()
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    **NO_AUTO_BROADCAST_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20kb",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _get_province_shuffle_partitionings(plan: str) -> list[str]:
    """Return the partitioning of each shuffle whose keys include province, last shuffle first."""
    return [
        partitioning
        for partitioning in re.findall(r"- Exchange (.*)", plan)
        if "province" in partitioning
    ]


def _get_largest_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "query",
    [
        "location_daily",
        "location_span",
        "rolling_week_average",
        "backlog_spikes",
        "case_free_runs",
        "filled_location_series",
        "reporting_gaps",
        "repeated_report_keys",
        "doubling_days",
        "saturation_curve_fit",
        "wave_segmentation",
    ],
)
def test_series_queries_shuffle_only_to_aggregate_and_sort(spark, small_dir, query):
    assert (
        len(
            _get_province_shuffle_partitionings(
                final_plan(QUERIES[query](spark, small_dir))
            )
        )
        == 2
    )


def test_version_history_shuffles_once_without_hot_keys(spark, small_dir, odd_dir):
    assert (
        len(
            _get_province_shuffle_partitionings(
                final_plan(QUERIES["report_version_history"](spark, small_dir))
            )
        )
        == 1
    )
    assert has_hot_key(cleaned_reports(spark, odd_dir), LOCATION_KEY)


def test_hot_location_is_partially_aggregated_before_shuffle(spark, odd_dir):
    plan = final_plan(QUERIES["location_daily"](spark, odd_dir))
    assert "partial_sum" in plan.rpartition("- Exchange")[2]


@pytest.mark.parametrize(
    "query, n_scans", [("location_daily", 1), ("reporting_gaps", 2)]
)
def test_series_reports_are_lazy_and_avoid_extra_scans(
    spark, small_dir, query, n_scans
):
    spark.sparkContext.setJobGroup(query, "building the plan")
    df = QUERIES[query](spark, small_dir)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(query) == []
    # Deduplicate matches: Spark prints a subquery at every use, along with its initial plan.
    plan = final_plan(df)
    assert len(set(re.findall(r"FileScan parquet \S+", plan))) == n_scans
    assert len(set(re.findall(r"Subquery .*\[id=#(\d+)", plan))) == n_scans - 1


@pytest.mark.parametrize("query", ["day_wise", "country_wise", "country_leaderboards"])
def test_country_reports_scan_cases_once_and_shuffle_only_aggregates(
    spark, small_dir, query
):
    plan = final_plan(QUERIES[query](spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[province", plan)) == 1
    assert _get_province_shuffle_partitionings(plan) == []


def test_scans_prune_unused_columns(spark, small_dir):
    plan = final_plan(QUERIES["raw_confirmed_deaths"](spark, small_dir))
    assert (
        "ReadSchema: struct<report_date:string,confirmed:bigint,deaths:bigint>" in plan
    )


@pytest.mark.parametrize(
    "query", ["latest_snapshot", "location_wise", "growth_rate_fit"]
)
def test_snapshot_reports_push_down_date_filter(spark, small_dir, query):
    assert "PushedFilters: [In(report_date" in final_plan(
        QUERIES[query](spark, small_dir)
    )


def test_snapshot_pushes_down_date_filter_on_typed_table(spark, small_dir, tmp_path):
    typed_df = write_table(
        QUERIES["typed_cases"](spark, small_dir), f"{tmp_path}/typed"
    )
    assert "EqualTo(date," in final_plan(snapshot(typed_df).rows)


def test_top_provinces_apply_window_group_limit_before_shuffle(spark, small_dir):
    plan = final_plan(QUERIES["top_provinces_per_country"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .* 15, Partial", plan)


def test_hot_join_key_is_split_across_partitions(spark):
    session = session_with_settings(spark, LOW_SKEW_THRESHOLD_CONF)
    skewed_df = session.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 > 0, -1, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = join_skewed(
        skewed_df, skewed_df.groupBy("key").agg(F.min("text").alias("least")), "key"
    )
    assert _get_largest_partition_fraction(joined_df.filter("text >= least")) < 0.1


def test_imputation_uses_skew_join_for_heavily_duplicated_report(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("casetrends.workspace.MAX_BROADCAST_BYTES", -1)
    typed_df = QUERIES["typed_cases"](
        session_with_settings(spark, LOW_SKEW_THRESHOLD_CONF), odd_dir
    )
    assert "skew=true" in final_plan(recovered_imputation(typed_df.repartition(8)))


def test_join_side_is_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr("casetrends.workspace.MAX_BROADCAST_BYTES", 1000)
    session = session_with_settings(spark, NO_AUTO_BROADCAST_CONF)
    small_df, large_df = (broadcast_if_small(session.range(size)) for size in (50, 500))
    assert "BroadcastHashJoin" in final_plan(session.range(100).join(small_df, "id"))
    assert "Broadcast" not in final_plan(session.range(100).join(large_df, "id"))


@pytest.fixture
def without_broadcasts(spark, monkeypatch) -> SparkSession:
    """Return a session with size-based broadcasts, adaptive execution and ANSI mode disabled."""
    monkeypatch.setattr("casetrends.workspace.MAX_BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.shuffle.partitions": "19",
    }
    return session_with_settings(spark, {**NO_AUTO_BROADCAST_CONF, **settings})


@pytest.mark.parametrize(
    "query",
    [
        "country_wise",
        "location_ranking",
        "province_treemap",
        "curves_since_100_cases",
        "report_version_history",
        "case_table_upsert",
        "country_daily_refresh",
    ],
)
def test_results_are_unchanged_without_broadcasts(without_broadcasts, odd_dir, query):
    assert_same_table(
        QUERIES[query](without_broadcasts, odd_dir), expected(query, odd_dir)
    )


def test_line_numbers_are_preserved_when_shuffle_join_excludes_ingested_files(
    without_broadcasts, tmp_path
):
    lines = [HEADER, *(f"A,Arden,0,0,1/2/21,{n},0,0" for n in range(2, 3000))]
    (tmp_path / "inbox").mkdir()
    for name in ("first", "second"):
        (tmp_path / "inbox" / f"{name}.csv").write_text("\n".join(lines))
        ingest_result = ingest_case_files(
            without_broadcasts, f"{tmp_path}/inbox", f"{tmp_path}/table"
        )
    assert ingest_result.accepted.filter("line_no = confirmed").count() == 2 * (
        len(lines) - 1
    )


@pytest.mark.parametrize(
    "query",
    [
        "location_ranking",
        "province_treemap",
        "report_version_history",
        "case_files_audit",
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_dir, query):
    df = QUERIES[query](spark, odd_dir)
    df.toArrow()
    simulate_shuffle_loss(spark)
    assert_same_table(df, expected(query, odd_dir))


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark):
    lineage = materialize(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
