"""Tests that duplicate key detection keeps task sizes bounded as the feeds grow."""

from __future__ import annotations

from keelwatch.plans import quality
from tests.costs import measure_cost
from tests.small_fleet import record


def test_task_size_is_bounded_and_replayed_records_count_once(
    spark, land, settings, monkeypatch
):
    monkeypatch.setattr("keelwatch.operators.frames._ROWS_PER_TASK", 100)
    row_count = 300 * spark.sparkContext.defaultParallelism
    jobs = [record("A", id=f"J{n}", days_ago=1) for n in range(row_count)]
    high_seq_duplicates = [
        {**jobs[0], "seq": 1 << 40},
        record("A", id="J0", context={"seq": 1 << 41}),
    ]
    landing = land(raw_jobs=[*jobs, *jobs[:5], *high_seq_duplicates])
    with measure_cost(spark) as cost:
        actual = quality.find_duplicate_keys(landing, settings).collect()
    assert actual == [("maintenance_jobs", "J0", "", 3, 2, jobs[0]["seq"], 1 << 41)]
    assert cost.largest_task < 200
