"""Tests that faults injected into meter series with known true hours are detected and repaired."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest

from keelwatch.analytics import meter_repair
from keelwatch.analytics.meter_repair import repair_readings
from keelwatch.queries.analysis import repair_meter_series
from tests.costs import measure_cost

START = datetime(2026, 4, 1, 8, tzinfo=timezone.utc)
TRUE_HOURS = [5000 + 10 * day for day in range(12)]

# Component -> modified day -> (injected value, clock offset in days, expected fault type).
FAULTS = {
    "clean": {},
    "digit added": {5: (50_500, 0, "slipped_digit")},
    "digit lost": {5: (505, 0, "slipped_digit")},
    "first slipped": {0: (500, 0, "slipped_digit")},
    "last slipped": {11: (51_100, 0, "slipped_digit")},
    "two slipped": {5: (50_500, 0, "slipped_digit"), 6: (506, 0, "slipped_digit")},
    "placeholder": {5: (9_999_999, 0, "outlier")},
    "dropout": {5: (0, 0, "outlier")},
    "two alike": {day: (500 + day, 0, "slipped_digit") for day in (5, 6)},
    "three alike": {day: (50_000 + 100 * day, 0, "slipped_digit") for day in (5, 6, 7)},
    "first two alike": {day: (500 + day, 0, "slipped_digit") for day in (0, 1)},
    "two runs": {day: (500 + day, 0, "slipped_digit") for day in (3, 4, 7, 8)},
    "two dropouts": {day: (0, 0, "outlier") for day in (5, 6)},
    "three dropouts": {day: (0, 0, "outlier") for day in (8, 9, 10)},
    "two placeholders": {day: (9_999_999, 0, "outlier") for day in (5, 6)},
    "three placeholders": {day: (9_999_999, 0, "outlier") for day in (1, 2, 3)},
    "three days early": {5: (5050, -3.01, "wrong_clock")},
    "days early, late on": {10: (5100, -2.5, "wrong_clock")},
    "month early": {5: (5050, -31, "wrong_clock")},
    "twice a month early": {
        5: (5050, -31, "wrong_clock"),
        6: (5060, -31, "wrong_clock"),
    },
    "decades early": {5: (5050, -10_957, "wrong_clock")},
    "year early": {5: (5050, -365, "wrong_clock"), 8: (5080, -365, "wrong_clock")},
    "month ahead": {5: (5050, 31, "wrong_clock")},
    "reset": {
        day: (10 * (day - 7), 0, "reset" if day == 8 else None) for day in range(8, 12)
    },
    "reset at the end": {11: (10, 0, "reset")},
    "slip before reset": {
        9: (50_900, 0, "slipped_digit"),
        10: (10, 0, "reset"),
        11: (20, 0, None),
    },
}


def run_repair(spark, readings):
    columns = ["component_id", "recorded_at", "hours_value", "fetched_at"]
    rows = [dict(zip(columns, reading), vessel_id="A") for reading in readings]
    return (
        repair_readings(spark.createDataFrame(pa.Table.from_pylist(rows)))
        .toArrow()
        .to_pylist()
    )


@pytest.fixture(scope="module")
def repaired(spark):
    return repair_injected_faults(spark)


def repair_injected_faults(spark):
    readings = []
    for component, faults in FAULTS.items():
        for day, true_hours in enumerate(TRUE_HOURS):
            reported_hours, offset_days, _ = faults.get(day, (true_hours, 0, None))
            recorded_at = START + timedelta(day + offset_days)
            fetched_at = START + timedelta(day + 1)
            readings.append(
                (component, recorded_at, Decimal(f"{reported_hours}.00"), fetched_at)
            )
    return sorted(run_repair(spark, readings), key=lambda row: row["repaired_at"])


@pytest.mark.parametrize("component", FAULTS)
def test_injected_faults_are_classified_and_repaired(repaired, component):
    rows = [row for row in repaired if row["component_id"] == component]
    assert [row["true_hours"] for row in rows] == TRUE_HOURS
    assert [row["repaired_at"] for row in rows] == [
        START + timedelta(day) for day in range(12)
    ]
    detected_faults = {
        day: row["fault"] for day, row in enumerate(rows) if row["fault"]
    }
    assert detected_faults == {
        day: fault for day, (_, _, fault) in FAULTS[component].items() if fault
    }


def test_long_idle_period_and_single_reading_are_not_flagged(spark):
    days_and_hours = [(-400, 100), (-399, 110), (0, 110), (1, 120)]
    fetched_at = START + timedelta(2)
    readings = [
        ("laid up", START + timedelta(d), Decimal(h), fetched_at)
        for d, h in days_and_hours
    ]
    rows = run_repair(spark, [*readings, ("lone", START, Decimal(7), START)])
    assert [row["fault"] for row in rows] == [None] * 5
    assert all(row["true_hours"] == row["hours_value"] for row in rows)


def test_repaired_sample_hours_are_monotonic_and_bounded_by_elapsed_time(
    spark, sample_folder
):
    repaired_pdf = repair_meter_series(spark, sample_folder).toPandas()
    repaired_pdf = repaired_pdf.astype({"true_hours": float}).sort_values(
        ["repaired_at", "recorded_at"]
    )
    deltas = (
        repaired_pdf.groupby("component_id")[["true_hours", "repaired_at"]]
        .diff()
        .dropna()
    )
    assert (
        deltas["true_hours"]
        .between(0, deltas["repaired_at"].dt.total_seconds() / 3600 + 25)
        .all()
    )
    assert 0 < repaired_pdf["fault"].notna().mean() < 0.01


def test_sliced_series_repair_matches_unsliced_repair(spark, repaired, monkeypatch):
    monkeypatch.setattr(meter_repair, "dense_components", lambda _: list(FAULTS)[1:])

    def sort_by_key(rows):
        return sorted(rows, key=lambda row: (row["component_id"], row["recorded_at"]))

    assert sort_by_key(repair_injected_faults(spark)) == sort_by_key(repaired)


def test_non_skewed_meters_are_shuffled_at_most_three_times(spark):
    fetched_at = START + timedelta(30)
    readings = [
        (f"E{n}", START + timedelta(day), Decimal(10 * day), fetched_at)
        for n in range(20)
        for day in range(30)
    ]
    with measure_cost(spark) as cost:
        assert len(run_repair(spark, readings)) == len(readings)
    assert cost.shuffled_by_stage.total() < 3.5 * len(readings)
