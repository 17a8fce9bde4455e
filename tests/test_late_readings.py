"""Tests that late-arriving readings scan only their own day and the adjacent stored days."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pyarrow as pa

from keelwatch.operators import meters


def test_days_adjacent_to_late_readings_are_scanned_once(spark):
    rng = random.Random(3)
    stored_days, incoming_days = (
        {
            f"E{n}": rng.sample(range(-70, 70), rng.randint(1, 40))
            for n in range(start_id, start_id + 40)
        }
        for start_id in (0, 5)
    )

    def make_readings_df(days_by_meter):
        rows = [
            {"component_id": meter, "day": day}
            for meter in days_by_meter
            for day in days_by_meter[meter]
        ]
        columns = [
            "timestamp_seconds(86400 * day) AS recorded_at",
            "day AS hours_value",
        ]
        df = spark.createDataFrame(pa.Table.from_pylist(rows))
        return df.selectExpr("component_id", "'A' AS vessel_id", *columns)

    expected = set()
    for meter in stored_days.keys() & incoming_days.keys():
        known_days = sorted(stored_days[meter])
        for day in (day for day in incoming_days[meter] if day <= known_days[-1]):
            earlier_days = [d for d in known_days if d < day]
            later_days = [d for d in known_days if d > day]
            days_to_scan = [
                *earlier_days[-1:],
                *({day} & set(known_days)),
                *later_days[:1],
            ]
            expected |= {(meter, date(1970, 1, 1) + timedelta(d)) for d in days_to_scan}
    actual_df = meters.get_days_to_scan(
        make_readings_df(incoming_days), meters.summarize(make_readings_df(stored_days))
    )
    assert sorted(actual_df.collect()) == sorted(expected)
