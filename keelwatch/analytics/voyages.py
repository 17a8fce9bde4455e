"""Voyage analytics: engine hours, port stays, route durations and duration prediction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numbers import hours_between
from keelwatch.operators import effects
from keelwatch.operators.covering import aggregate_covering_intervals
from keelwatch.operators.frames import union_all
from keelwatch.operators.lookup import join_dimension
from keelwatch.operators.ordered import (
    SUM,
    Ordering,
    time_slice,
    number_slice,
    add_previous_row,
    add_running_aggregates,
)
from keelwatch.settings import Settings
from keelwatch.sources.scratch import materialize

_DURATION_PENALTIES = {"kind_of_voyage": 10.0, "lane": 0.2, "vessel_id": 4.0}


def compute_engine_hours(
    voyages: DataFrame, readings: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate each voyage's readings in (departure, arrival], or up to now without an arrival.

    Voyages can overlap and one vessel may have very many, so this avoids a range join to readings.
    Counts and hours are differences between running totals on the vessel's timeline.
    """
    end = F.coalesce("arrival_date", F.lit(settings.now))
    has_valid_interval = F.col("departure_date") <= end
    legs = materialize(
        voyages.select(
            "voyage_id",
            "vessel_id",
            "duration_days",
            F.when(has_valid_interval, F.col("departure_date")).alias("start"),
            F.when(has_valid_interval, end).alias("end"),
        ),
        "legs",
    )
    timeline = materialize(_build_timeline(legs, readings), "timeline")

    def get_totals_at(boundary: str) -> DataFrame:
        return timeline.where("is_port_call").selectExpr(
            "vessel_id",
            f"at AS {boundary}",
            f"struct(readings, hours, departures) AS at_{boundary}",
        )

    def compute_delta(metric: str) -> Column:
        return F.coalesce(
            F.col(f"at_end.{metric}") - F.col(f"at_start.{metric}"), F.lit(0)
        )

    for boundary in ("start", "end"):
        legs = join_dimension(legs, get_totals_at(boundary), ["vessel_id", boundary])
    legs = legs.selectExpr("*", "at_start.departures AS rank", "`end` AS at")
    join_keys = ["vessel_id", "rank", "at"]
    distinct_legs = legs.where("start IS NOT NULL").select(join_keys).distinct()
    component_counts = aggregate_covering_intervals(
        distinct_legs, _find_first_readings(timeline), ["vessel_id"], SUM
    )
    return join_dimension(legs, component_counts, join_keys).select(
        "voyage_id",
        "vessel_id",
        "duration_days",
        compute_delta("readings").alias("readings"),
        F.coalesce("covering", F.lit(0)).alias("components"),
        compute_delta("hours").cast("decimal(20,2)").alias("hours_run"),
    )


def _build_timeline(legs: DataFrame, readings: DataFrame) -> DataFrame:
    """Union readings and port calls, with per-vessel running totals of readings, hours and departures."""
    port_calls = (
        legs.where("start IS NOT NULL")
        .selectExpr("vessel_id", "stack(2, start, 1, `end`, 0) AS (at, departs)")
        .groupBy("vessel_id", "at")
        .agg(F.max("departs").alias("departs"))
    )
    reading_events = readings.selectExpr(
        "vessel_id", "recorded_at AS at", "component_id", "delta_hours"
    )
    events = union_all([reading_events, port_calls]).withColumn(
        "is_port_call", F.isnotnull("departs")
    )
    aggregates = {
        "readings": (SUM, F.expr("IF(is_port_call, 0, 1)")),
        "hours": (SUM, F.expr("coalesce(delta_hours, 0.00)")),
        "departures": (SUM, F.expr("coalesce(departs, 0)")),
    }
    ordering = Ordering(["vessel_id"], ["at", "is_port_call"], time_slice("at"))
    return add_running_aggregates(events, ordering, aggregates).drop(
        "delta_hours", "departs"
    )


def _find_first_readings(timeline: DataFrame) -> DataFrame:
    """Return each component's first reading after a departure, with the departure ranks it covers.

    A voyage's distinct component count is the number of these readings that cover its departure
    rank and were recorded at or before its end.
    """
    first_readings = (
        timeline.where("NOT is_port_call AND departures > 0")
        .groupBy("vessel_id", "component_id", "departures")
        .agg(F.min("at").alias("at"))
    )
    ordering = Ordering(
        ["vessel_id", "component_id"], ["departures"], number_slice("departures")
    )
    return add_previous_row(first_readings, ordering, ["departures"]).selectExpr(
        "vessel_id",
        "coalesce(previous.departures, 0) + 1 AS first_rank",
        "departures AS last_rank",
        "at",
        "1 AS value",
    )


def compute_port_stays(voyages: DataFrame) -> DataFrame:
    """Compute the time between each arrival and the vessel's next departure.

    `finding` is `overlap` if that departure precedes the arrival, `missing_leg` if it is from a
    different port, and null otherwise.
    """
    ordering = Ordering(["vessel_id"], ["departure_date", "voyage_id"])
    departed_voyages = voyages.where("departure_date IS NOT NULL")
    stay_hours = hours_between(F.col("previous.arrival_date"), F.col("departure_date"))
    is_port_mismatch = effects.normalize_category(
        "departure_port"
    ) != effects.normalize_category("previous.arrival_port")
    return (
        add_previous_row(
            departed_voyages, ordering, ["voyage_id", "arrival_port", "arrival_date"]
        )
        .where("previous.arrival_date IS NOT NULL")
        .select(
            "previous.voyage_id",
            "vessel_id",
            F.col("previous.arrival_port").alias("port"),
            F.col("previous.arrival_date").alias("arrived_at"),
            F.col("voyage_id").alias("next_voyage_id"),
            stay_hours.alias("stay_hours"),
            F.when(stay_hours < 0, "overlap")
            .when(is_port_mismatch, "missing_leg")
            .alias("finding"),
        )
    )


def compute_route_durations(voyages: DataFrame) -> DataFrame:
    """Compute the voyage count and approximate median and p90 duration per directed port pair."""
    return (
        voyages.where(
            "departure_port <> '' AND arrival_port <> '' AND duration_days > 0"
        )
        .groupBy("departure_port", "arrival_port")
        .agg(
            F.count("*").alias("voyages"),
            F.percentile_approx("duration_days", [0.5, 0.9]).alias("days"),
        )
        .withColumns({"median_days": F.col("days")[0], "p90_days": F.col("days")[1]})
        .drop("days")
    )


def predict_durations(voyages: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict durations of voyages departing on or after `cutoff`, training on earlier arrivals.

    Duration is modelled as a product of factors for the voyage type, the lane (an undirected port
    pair) and the vessel. `baseline_days` is the training set's mean duration, for comparison.
    """
    is_train = (F.col("duration_days") > 0) & (F.col("arrival_date") < cutoff)
    is_test = F.col("departure_date") >= cutoff
    ports = [
        effects.normalize_category("departure_port"),
        effects.normalize_category("arrival_port"),
    ]
    sorted_ports = F.struct(
        F.least(*ports).alias("one_end"), F.greatest(*ports).alias("other_end")
    )
    lane = F.when(ports[0].isNotNull() & ports[1].isNotNull(), sorted_ports)
    features_df = voyages.where(is_train | is_test).select(
        "voyage_id",
        F.col("duration_days").alias("actual_days"),
        F.when(is_train, F.log("duration_days")).alias("target"),
        effects.normalize_category("voyage_type").alias("kind_of_voyage"),
        lane.alias("lane"),
        "vessel_id",
    )
    scored_df = effects.add_effect_score(features_df, _DURATION_PENALTIES, binary=False)
    baseline = scored_df.where("target IS NOT NULL").select(
        F.avg(F.col("actual_days").cast("double"))
    )
    return scored_df.where("target IS NULL").select(
        "voyage_id",
        "actual_days",
        baseline.scalar().alias("baseline_days"),
        F.exp("score").alias("predicted_days"),
    )
