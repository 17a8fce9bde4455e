"""Hour meter analytics: anomaly detection, stale deltas and usage forecasts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numbers import days_between
from keelwatch.operators.covering import aggregate_covering_intervals
from keelwatch.operators.lookup import join_dimension
from keelwatch.operators.meters import build_meter_ordering, add_deltas
from keelwatch.operators.ordered import (
    MAX,
    Ordering,
    time_slice,
    add_row_number,
    add_previous_row,
    add_running_aggregates,
)
from keelwatch.settings import Settings
from keelwatch.sources.scratch import materialize

# A meter with whole-hour resolution can gain up to one hour more than the elapsed time.
_TOLERANCE_HOURS = 1
_MICROS_PER_HOUR = 3_600_000_000
_MIN_READINGS_TO_FIT = 3
_NEGLIGIBLE_RATE = 1e-9


def detect_anomalies(readings: DataFrame) -> DataFrame:
    """Return readings that decreased (`decrease`) or rose faster than elapsed time (`too_fast`)."""
    change = F.col("hours_value") - F.col("previous.hours_value")
    elapsed_micros = F.unix_micros("recorded_at") - F.unix_micros(
        "previous.recorded_at"
    )
    is_too_fast = (change - _TOLERANCE_HOURS) * _MICROS_PER_HOUR > elapsed_micros
    return (
        add_previous_row(
            readings, build_meter_ordering(), ["recorded_at", "hours_value"]
        )
        .select(
            "component_id",
            "recorded_at",
            "vessel_id",
            "hours_value",
            F.col("previous.recorded_at").alias("previous_at"),
            change.alias("change_hours"),
            F.when(change < 0, "decrease").when(is_too_fast, "too_fast").alias("kind"),
        )
        .where("kind IS NOT NULL")
    )


def oversized_deltas(readings: DataFrame) -> DataFrame:
    """Return stored readings whose delta is null because `change_hours` overflowed its column."""
    changes = add_deltas(readings)
    return changes.where("delta_hours IS NULL AND change_hours IS NOT NULL").drop(
        "delta_hours"
    )


def compute_stale_deltas(readings: DataFrame) -> DataFrame:
    """Compare each reading's delta as stored by incremental loading with its true delta.

    A load computes each delta once, from the closest earlier reading available at that time, and
    never updates it. `readings` must include `fetched_at`, which identifies each reading's run.
    """
    columns = ["recorded_at", "hours_value", "fetched_at"]
    projected = readings.select("component_id", *columns)
    with_previous = materialize(
        add_previous_row(projected, build_meter_ordering(), columns), "paired-readings"
    )
    baseline = F.coalesce("basis", "previous.hours_value")
    return with_previous.join(
        _find_stale_baselines(with_previous), ["component_id", "recorded_at"], "left"
    ).select(
        "component_id",
        "recorded_at",
        "hours_value",
        (F.col("hours_value") - baseline).alias("stored_delta"),
        (F.col("hours_value") - F.col("previous.hours_value")).alias("true_delta"),
        (~baseline.eqNullSafe(F.col("previous.hours_value"))).alias("stale"),
    )


def _find_stale_baselines(with_previous: DataFrame) -> DataFrame:
    """Find the baseline used for the delta of each reading that arrived before its predecessor.

    A reading is the end of the known series from its own run until the run before its successor's.
    The baseline is therefore the closest earlier reading whose run interval covers this reading's
    run. If there is none, the delta was deferred until the first run to load any earlier reading.
    """
    runs = with_previous.select("fetched_at").distinct()
    fetch_order = Ordering([], ["fetched_at"], time_slice("fetched_at"))
    runs = materialize(add_row_number(runs, fetch_order, "run"), "runs")
    transitions = with_previous.where("fetched_at <> previous.fetched_at").selectExpr(
        "*", "previous.fetched_at AS previous_fetch"
    )
    transitions = join_dimension(transitions, runs, "fetched_at")
    transitions = join_dimension(
        transitions, runs.toDF("previous_fetch", "previous_run"), "previous_fetch"
    )

    intervals = transitions.selectExpr(
        "component_id",
        "previous_run AS first_rank",
        "run - 1 AS last_rank",
        "recorded_at AS at",
        "previous AS value",
    )
    earliest_arrival = F.struct((-F.col("previous_run")).alias("earliness"), "previous")
    probes = add_running_aggregates(
        transitions,
        build_meter_ordering(),
        {"first": (MAX, earliest_arrival)},
        keep=F.expr("run < previous_run"),
    ).selectExpr(
        "component_id",
        "run AS rank",
        "recorded_at AS at",
        "first.previous.hours_value AS awaited",
    )
    return aggregate_covering_intervals(
        probes, intervals, ["component_id"], MAX
    ).selectExpr(
        "component_id",
        "at AS recorded_at",
        "coalesce(covering.hours_value, awaited) AS basis",
    )


def forecast_usage(
    readings: DataFrame, settings: Settings, days_ahead: int = 30
) -> DataFrame:
    """Estimate each component's usage rate and its meter value `days_ahead` days after the run.

    Fits a least-squares line to the readings since the meter last decreased.
    """
    history = readings.where(F.col("recorded_at") <= settings.now)
    changes = add_deltas(history.select("component_id", "recorded_at", "hours_value"))
    changes = materialize(changes.drop("delta_hours"), "meter-changes")
    resets = (
        changes.where("change_hours < 0")
        .groupBy("component_id")
        .agg(F.max("recorded_at").alias("reset_at"))
    )
    # Measure time relative to the forecast timestamp, so the intercept is the forecast.
    days = days_between(
        F.lit(settings.now + timedelta(days=days_ahead)), F.col("recorded_at")
    )
    rate = F.regr_slope("hours_value", days)
    return (
        join_dimension(changes, resets, "component_id")
        .where("reset_at IS NULL OR recorded_at >= reset_at")
        .groupBy("component_id")
        .agg(
            F.count("*").alias("readings"),
            F.min("recorded_at").alias("fitted_from"),
            F.when(F.abs(rate) < _NEGLIGIBLE_RATE, 0.0)
            .otherwise(rate)
            .alias("hours_per_day"),
            F.regr_intercept("hours_value", days).alias("forecast_hours"),
        )
        .where(F.col("readings") >= _MIN_READINGS_TO_FIT)
    )
