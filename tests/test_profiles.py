"""Tests that the field name profile counts records without shuffling one row per record."""

from __future__ import annotations

from keelwatch.plans import profiles
from tests.costs import measure_cost
from tests.small_fleet import record


def test_preaggregates_records_with_same_schema_and_counts_duplicates_once(spark, land):
    vessels = [record(id=f"V{n}", context={"seq": n}) for n in range(-1000, 1000)]
    landing = land(raw_vessels=[*vessels, *vessels[::7]])
    with measure_cost(spark) as cost:
        (profile,) = profiles.spellings(landing).collect()
    assert (profile.field_name, profile.json_type, profile.records) == (
        "id",
        "string",
        len(vessels),
    )
    assert cost.shuffled_by_stage.total() < len(vessels) / 20
