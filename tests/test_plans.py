"""Tests for the query plan properties that let jobs scale to a large fleet."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from keelwatch.analytics.crew import build_assignment_history
from keelwatch.operators.lookup import join_dimension
from keelwatch.operators.meters import dense_components, add_deltas
from keelwatch.operators.ordered import Ordering, add_previous_row
from keelwatch.plans.readings import validate_and_pair
from keelwatch.queries import analysis, dashboard, kpis
from tests.costs import measure_cost
from tests.spark_options import options

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        kpis.fleet_summary,
        kpis.kpi_vessel_direct,
        kpis.vessel_directory,
        dashboard.stock_shortage_profile,
        dashboard.report_running_hours,
        analysis.deadline_worklist,
        analysis.crew_assignment_history,
        analysis.voyage_engine_hours,
    ],
)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_global_window(
    spark, small_folder, plan_of, query
):
    with options(spark, NO_BROADCASTS):
        plan = plan_of(query(spark, small_folder))
    assert not re.search("EvalPython|InPandas|Cartesian|NestedLoop|Broadcast", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan)


def test_each_scan_parses_its_payloads_once(spark, small_folder, plan_of):
    plan = plan_of(kpis.report_engine_hours(spark, small_folder))
    assert (
        plan.count("from_json(")
        == len(re.findall(r"FileScan parquet \[[^]]*payload", plan))
        > 0
    )


def test_fetched_at_filter_is_pushed_down(spark, small_folder, plan_of):
    plan = plan_of(dashboard.direct_rest_violations(spark, small_folder))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(fetched_at", plan)


def test_lookup_uses_skew_join_even_with_aggregated_dimension(spark, plan_of):
    small_partitions_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    with options(spark, {**NO_BROADCASTS, **small_partitions_conf}):
        fact_df = spark.range(0, 60_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "id"
        )
        dimension_df = fact_df.groupBy("key").agg(F.max("id").alias("last"))
        joined_df = join_dimension(fact_df, dimension_df, "key").where("id + 1 > last")
        assert len(joined_df.collect()) == 40_001
        assert "skew=true" in plan_of(joined_df)


def test_single_component_is_distributed_across_tasks(spark):
    readings_df = spark.range(60_000).selectExpr(
        "'logger' AS component_id",
        "timestamp_seconds(id * 3) AS recorded_at",
        "id AS hours_value",
    )
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        by_task = add_deltas(readings_df).groupBy(F.spark_partition_id())
        hours_per_task = [row[1] for row in by_task.agg(F.sum("delta_hours")).collect()]
    assert sum(hours_per_task) == 59_999
    assert max(hours_per_task) < 60_000 / 4


def test_only_slice_boundaries_of_dense_component_are_shuffled_twice(spark, plan_of):
    readings_df = spark.range(3_000_000).selectExpr(
        "IF(id % 3 > 0, 'logger', string(id % 3000)) AS component_id",
        "timestamp_seconds(id) AS recorded_at",
        "id AS hours_value",
    )
    assert dense_components(readings_df) == ["logger"]
    readings_df = readings_df.where("hours_value < 30000")
    assert plan_of(add_deltas(readings_df, dense=[])).count("Exchange") == 1
    deltas_df = add_deltas(readings_df, dense=["logger"])
    assert sorted(deltas_df.collect()) == sorted(add_deltas(readings_df).collect())
    final_plan, _ = plan_of(deltas_df).split("Initial Plan")
    assert (final_plan.count("Range ("), final_plan.count("ReusedExchange")) == (1, 1)


@pytest.mark.parametrize(
    ("query", "most"),
    [(kpis.kpi_top_k, 39), (kpis.report_engine_hours, 14), (kpis.kpi_jobs, 6)],
)
def test_vessel_list_is_parsed_once_and_exchanges_are_bounded(
    spark, small_folder, plan_of, query, most
):
    with options(spark, NO_BROADCASTS):
        df = query(spark, small_folder)
        assert plan_of(df).count("Exchange") <= most
    assert not any("raw_vessels" in name for name in df.inputFiles())


def test_single_crew_member_with_sparse_seqs_is_distributed_across_tasks(
    spark, plan_of
):
    df = spark.range(40_000).selectExpr("'m1' AS crew_member_id", "id * 1000000 AS seq")
    by_arrival = Ordering(["crew_member_id"], ["seq"])
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with options(spark, conf):
        by_task = add_previous_row(df, by_arrival, ["seq"]).groupBy(
            F.spark_partition_id()
        )
        assert (
            max(row[1] for row in by_task.agg(F.count("previous")).collect())
            < 40_000 / 5
        )
    assignments_df = df.selectExpr(
        "*", "'A' AS vessel_id", "'cook' AS rank", "now() AS fetched_at"
    )
    assert "rangepartitioning" in plan_of(build_assignment_history(assignments_df))


def test_readings_are_paired_in_small_tasks_for_skewed_single_partition_input(
    spark, monkeypatch
):
    monkeypatch.setattr("keelwatch.operators.frames._ROWS_PER_TASK", 1000)
    row_count = 2000 * spark.sparkContext.defaultParallelism
    readings_df = spark.range(row_count, numPartitions=1).selectExpr(
        "string(IF(id % 4 = 0, 0, id % 1000)) AS component_id",
        "'0' AS vessel_id",
        "timestamp_seconds(60 * id) AS recorded_at",
        "double(id) AS hours_value",
        "id AS seq",
    )

    def get_parent_keys(table):
        return spark.range(1000).selectExpr(f"string(id) AS {table.key[0]}")

    many_partitions_conf = {**NO_BROADCASTS, "spark.sql.shuffle.partitions": "40"}
    with options(spark, many_partitions_conf), measure_cost(spark) as cost:
        paired_df = validate_and_pair(
            readings_df, get_parent_keys, ["0"], row_count
        ).where("is_first AND is_valid")
        task_sizes = [
            row["count"]
            for row in paired_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(task_sizes) == row_count and max(task_sizes) < row_count / 8
    assert cost.shuffled_by_stage.total() < 2 * row_count + 2500
