"""Tests comparing the skew-safe operators with brute-force results on heavily skewed groups."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelwatch.operators import constraints
from keelwatch.operators.covering import aggregate_covering_intervals
from keelwatch.operators.graph import find_connected_components
from keelwatch.operators.ordered import (
    MAX,
    MIN,
    SUM,
    Ordering,
    number_slice,
    add_row_number,
    add_previous_row,
    add_running_aggregates,
)
from keelwatch.schema import tables
from tests.spark_options import options

SLICE_WIDTHS = [1, 7, 50, 10_000, "sampled"]


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing, which would merge the small sampled slices into one."""
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def make_skewed_rows():
    rng = random.Random(5)
    groups = ["hot"] * 6 + ["a", "b", "c", None]
    return [
        {
            "group": rng.choice(groups),
            "step": step,
            "value": rng.choice([None, *range(-3, 4)]),
        }
        for step in sorted(rng.sample(range(-200, 400), 300))
    ]


def make_ordering(width):
    slice_expr = None if width == "sampled" else number_slice("step", width)
    return Ordering(["group"], ["step"], slice_expr)


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_previous_and_next_rows_are_found_across_slices(spark, width):
    rows = make_skewed_rows()
    paired_df = add_previous_row(
        make_df(spark, rows), make_ordering(width), ["step", "value"], following=True
    )
    actual = {row.step: (row.previous, row.following) for row in paired_df.collect()}
    assert len(actual) == len(rows)
    for row in rows:
        group_rows = [
            (other["step"], other["value"])
            for other in rows
            if other["group"] == row["group"]
        ]
        previous_row = max(
            (other for other in group_rows if other[0] < row["step"]), default=None
        )
        next_row = min(
            (other for other in group_rows if other[0] > row["step"]), default=None
        )
        assert actual[row["step"]] == (previous_row, next_row)


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_running_aggregates_accumulate_across_slices(spark, width):
    rows = make_skewed_rows()
    aggregations = {
        name: (agg, F.col("value")) for name, agg in dict(s=SUM, hi=MAX, lo=MIN).items()
    }
    actual_df = add_running_aggregates(
        make_df(spark, rows),
        make_ordering(width),
        aggregations,
        keep=F.col("step") % 3 == 0,
    )
    expected, values_by_group = {}, defaultdict(list)
    for row in rows:
        values = values_by_group[row["group"]]
        values += [] if row["value"] is None else [row["value"]]
        if row["step"] % 3 == 0:
            aggregates = [agg(values) if values else None for agg in (sum, max, min)]
            expected[row["step"]] = tuple(aggregates)
    assert {
        row.step: (row.s, row.hi, row.lo) for row in actual_df.collect()
    } == expected


def test_row_numbers_follow_global_ordering(spark):
    rows = make_skewed_rows()
    numbered_df = add_row_number(
        make_df(spark, rows), Ordering([], [F.desc("step")]), "position"
    )
    steps = [
        row.step for row in sorted(numbered_df.collect(), key=lambda row: row.position)
    ]
    assert steps == [row["step"] for row in reversed(rows)]
    assert sorted(row.position for row in numbered_df.collect()) == list(
        range(1, len(rows) + 1)
    )


def test_covering_interval_aggregation_matches_brute_force_join(spark):
    rng = random.Random(8)

    def make_random_point():
        timestamp = datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(
            minutes=5 * rng.randrange(12)
        )
        return {"key": rng.choice("aab"), "at": timestamp}

    intervals = [
        dict(
            make_random_point(),
            first_rank=rng.randint(1, 40),
            last_rank=rng.randint(0, 70),
            value=n,
        )
        for n in range(150)
    ]
    probes = [
        {**make_random_point(), "rank": rng.randint(1, 72), "number": n}
        for n in range(200)
    ]

    def compute_expected_sum(probe):
        values = [
            interval["value"]
            for interval in intervals
            if interval["key"] == probe["key"]
            and interval["first_rank"] <= probe["rank"] <= interval["last_rank"]
            and interval["at"] <= probe["at"]
        ]
        return sum(values) if values else None

    aggregated_df = aggregate_covering_intervals(
        make_df(spark, probes), make_df(spark, intervals), ["key"], SUM
    )
    actual = {row.number: row.covering for row in aggregated_df.collect()}
    assert actual == {probe["number"]: compute_expected_sum(probe) for probe in probes}


def test_connected_components_handle_long_chains_and_hubs(spark):
    nodes = random.Random(2).sample(range(1000), 400)
    chain = nodes[:250]
    hub = nodes[250:390]
    pair = nodes[390:392]
    isolated_nodes = nodes[392:]
    memberships = [
        *[
            (node, f"link {i + offset}")
            for i, node in enumerate(chain)
            for offset in (0, 1)
        ],
        *[(node, "hub") for node in hub],
        *[(node, "pair") for node in pair * 2],
        *[(node, f"own {node}") for node in isolated_nodes],
    ]
    memberships_df = make_df(
        spark,
        [{"node": node, "shared": shared_key} for node, shared_key in memberships],
    )
    expected = [
        (n, min(group))
        for group in (chain, hub, pair)
        for n in group
        if n != min(group)
    ]
    assert sorted(
        find_connected_components(memberships_df, "node", "shared").collect()
    ) == sorted(expected)


def test_rejected_record_lists_all_constraint_violations(spark):
    period_date = datetime(2026, 5, 1).date()
    records = [
        {
            "crew_member_id": "ok",
            "period_date": period_date,
            "deficit_hours": 999.99,
            "severity": None,
        },
        {
            "crew_member_id": "bad",
            "period_date": None,
            "deficit_hours": 1000.0,
            "severity": "odd",
        },
    ]
    table = tables.REST_VIOLATIONS
    valid_df, rejected_df = constraints.split(make_df(spark, records), table)
    assert valid_df.select("crew_member_id", "rest_hours_required").collect() == [
        ("ok", 10)
    ]
    assert [row.reasons for row in rejected_df.collect()] == [
        ["period_date:not_null", "deficit_hours:out_of_range", "severity:not_listed"]
    ]
    with pytest.raises(constraints.RecordsRejected):
        constraints.split(make_df(spark, records), table, strict=True)
