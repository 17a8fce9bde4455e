"""Maintenance analytics: meter-based due status, service intervals and lateness risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.operators import effects
from keelwatch.operators.frames import union_all
from keelwatch.operators.lookup import join_dimension
from keelwatch.operators.ordered import (
    MAX,
    MIN,
    Ordering,
    time_slice,
    number_slice,
    add_previous_row,
    add_running_aggregates,
)
from keelwatch.settings import Settings
from keelwatch.sources.scratch import materialize

# Meter values have two decimals, so a bucket this wide holds at most 10,000 distinct values.
_HOURS_PER_BUCKET = 100
_LATENESS_PENALTIES = {"kind_of_work": 1.0, "vessel_id": 3.0, "component_id": 12.0}


def compute_due_by_hours(
    jobs: DataFrame, readings: DataFrame, settings: Settings
) -> DataFrame:
    """For unfinished jobs with a meter target, compute the hours left and when it was reached.

    To avoid a range join, targets and readings are unioned and sorted by descending meter value.
    The earliest reading at or above a target is then a running minimum.
    """
    pending_jobs = jobs.where("status <> 'done' AND hours_at_due IS NOT NULL")
    columns = ["job_id", "vessel_id", "component_id", "status", "hours_at_due"]
    pending_jobs = materialize(pending_jobs.select(columns), "pending-jobs")
    meter_levels = materialize(
        _filter_readings_for_jobs(
            pending_jobs, readings.where(F.col("recorded_at") <= settings.now)
        )
        .groupBy("component_id", F.col("hours_value").alias("hours_at_due"))
        .agg(
            F.min("recorded_at").alias("first_at"),
            F.max("recorded_at").alias("last_at"),
        ),
        "meter-levels",
    )
    current_hours = meter_levels.groupBy("component_id").agg(
        F.max_by("hours_at_due", "last_at").alias("current_hours")
    )

    join_keys = ["component_id", "hours_at_due"]
    is_target = F.col("first_at").isNull()
    hours_desc = Ordering(
        ["component_id"],
        [F.desc("hours_at_due"), is_target],
        number_slice("hours_at_due", _HOURS_PER_BUCKET),
    )
    reached_times = add_running_aggregates(
        union_all([meter_levels, pending_jobs.select(join_keys).distinct()]),
        hours_desc,
        {"reached_at": (MIN, F.col("first_at"))},
        keep=is_target,
    ).select(*join_keys, "reached_at")

    hours_left = F.col("hours_at_due") - F.col("current_hours")
    return join_dimension(
        join_dimension(pending_jobs, current_hours, "component_id"),
        reached_times,
        join_keys,
    ).select(
        *columns,
        "current_hours",
        hours_left.alias("hours_left"),
        F.coalesce(hours_left <= 0, F.lit(False)).alias("due_by_hours"),
        "reached_at",
    )


def compute_service_intervals(jobs: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each closed job's meter value at closing and the hours run since the previous job."""
    closed_jobs = jobs.where("closed_at IS NOT NULL AND component_id <> ''")
    closed_jobs = materialize(
        closed_jobs.select("job_id", "component_id", "closed_at"), "closed-jobs"
    )

    # As-of join: union closing times with the readings and forward-fill the latest reading.
    join_keys = ["component_id", "closed_at"]
    timeline = _filter_readings_for_jobs(closed_jobs, readings).selectExpr(
        "component_id",
        "recorded_at AS closed_at",
        "struct(recorded_at, hours_value) AS reading",
    )
    is_closing = F.col("reading").isNull()
    meter_values = add_running_aggregates(
        union_all([timeline, closed_jobs.select(join_keys).distinct()]),
        Ordering(["component_id"], ["closed_at", is_closing], time_slice("closed_at")),
        {"latest": (MAX, F.col("reading"))},
        keep=is_closing,
    ).selectExpr(*join_keys, "latest.hours_value AS hours_at_closing")

    closing_order = Ordering(["component_id"], ["closed_at", "job_id"])
    jobs_with_hours = join_dimension(closed_jobs, meter_values, join_keys)
    return add_previous_row(
        jobs_with_hours, closing_order, ["job_id", "hours_at_closing"]
    ).selectExpr(
        "job_id",
        *join_keys,
        "hours_at_closing",
        "previous.job_id AS previous_job_id",
        "hours_at_closing - previous.hours_at_closing AS hours_since_previous",
    )


def find_postponed_jobs(records: DataFrame) -> DataFrame:
    """Summarize postponements per job: count, total days, and count while already overdue.

    Postponing a job removes it from the overdue count without any work being done, and the job
    table keeps no history of the change. `records` contains accepted job records before merging.
    """
    due_dates = records.where("due_date IS NOT NULL").select(
        "job_id", "seq", "fetched_at", "due_date"
    )
    arrival_order = Ordering(["job_id"], ["seq"])
    return (
        add_previous_row(due_dates.distinct(), arrival_order, ["due_date"])
        .where("due_date > previous.due_date")
        .groupBy("job_id")
        .agg(
            F.count("*").alias("postponements"),
            F.sum(F.datediff("due_date", "previous.due_date")).alias("days_postponed"),
            F.count_if(F.col("previous.due_date") < F.to_date("fetched_at")).alias(
                "when_overdue"
            ),
            F.max_by("fetched_at", "seq").alias("last_postponed_at"),
        )
    )


def predict_lateness_risk(
    jobs: DataFrame, settings: Settings, cutoff: date
) -> DataFrame:
    """Predict the probability that each job due on or after `cutoff` misses its due date.

    The model is trained on jobs due before `cutoff`, with maintenance type, vessel and component as
    features. `missed` is the actual outcome, or null if it is not yet known.
    """
    due_date = F.col("due_date")
    closed_date = F.to_date("closed_at")
    has_outcome = (due_date < settings.today) & (
        closed_date.isNotNull() | (F.col("status") != "done")
    )
    missed = F.when(has_outcome, F.coalesce(closed_date > due_date, F.lit(True)))
    examples = jobs.where(due_date.isNotNull()).select(
        "job_id",
        "due_date",
        missed.alias("missed"),
        F.when(due_date < cutoff, missed.cast("double")).alias("target"),
        effects.normalize_category("maintenance_type").alias("kind_of_work"),
        "vessel_id",
        F.nullif("component_id", F.lit("")).alias("component_id"),
    )
    return (
        effects.add_effect_score(examples, _LATENESS_PENALTIES, binary=True)
        .where(due_date >= cutoff)
        .select(
            "job_id",
            "due_date",
            "missed",
            effects.sigmoid(F.col("score")).alias("risk"),
        )
    )


def _filter_readings_for_jobs(jobs: DataFrame, readings: DataFrame) -> DataFrame:
    return join_dimension(
        readings, jobs.select("component_id").distinct(), "component_id", "left_semi"
    )
