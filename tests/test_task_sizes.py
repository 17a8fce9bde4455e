"""Tests that per-task memory use during a load does not grow with fleet size."""

from __future__ import annotations

from keelwatch.operators.lookup import join_dimension
from keelwatch.schema.tables import PeriodPartitioning, Table
from tests.costs import measure_cost
from tests.spark_options import options


def test_large_daily_partition_is_sorted_and_written_by_multiple_tasks(spark, store):
    columns = {"day": "date", "note": "string"}
    table = Table(
        "notes",
        columns,
        key=("note",),
        bookkeeping={},
        period=PeriodPartitioning("day"),
    )
    df = spark.range(0, 600_000, numPartitions=16).selectExpr(
        "DATE '2026-05-30' AS day", "sha2(string(id), 256) AS note"
    )
    with measure_cost(spark) as cost:
        store.write(table, df)
    assert cost.largest_task < 300_000
    assert store.read(table).count() == 600_000


def test_vessel_lookup_uses_shuffled_hash_join_without_sort(store, capsys):
    vessels_df = store.spark.range(500).selectExpr(
        "'V' || id AS vessel_id", "true AS listed"
    )
    records_df = store.spark.range(2000).selectExpr(
        "'V' || IF(id < 1000, id, 0) AS vessel_id"
    )
    with options(store.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_dimension(records_df, vessels_df, "vessel_id")
        assert sum(row.listed is None for row in joined_df.collect()) == 500
    joined_df.explain()
    final_plan, _, _ = capsys.readouterr().out.partition("Initial Plan")
    assert "ShuffledHashJoin" in final_plan and "Sort" not in final_plan
