"""Crew rest analytics: violation streaks, vessel attribution, corrections and risk prediction.

Windows run on at most one row per member and date, so the date range bounds their partition size.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.numbers import round_half_even
from keelwatch.operators import effects, merge
from keelwatch.operators.lookup import join_dimension
from keelwatch.plans.reports import get_recent_violations
from keelwatch.schema.tables import REST_VIOLATIONS
from keelwatch.settings import Settings
from keelwatch.sources.scratch import materialize

_MEMBER_DAY_KEY = list(REST_VIOLATIONS.key)

# Prior for members with no history: assume they rest this many hours above the requirement.
_BASELINE_MARGIN_HOURS = 2.0
_PRIOR_DAYS = 2


def find_violation_streaks(violations: DataFrame) -> DataFrame:
    """Return each member's streaks of two or more consecutive days with a rest violation."""
    member_window = Window.partitionBy("crew_member_id").orderBy("period_date")
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = F.unix_date("period_date") - F.row_number().over(member_window)
    severity_rank = F.array_position(
        F.lit(list(REST_VIOLATIONS.allowed["severity"])), F.col("severity")
    )
    return (
        violations.withColumn("run", streak_id)
        .groupBy("crew_member_id", "run")
        .agg(
            F.min("period_date").alias("first_date"),
            F.max("period_date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("deficit_hours").alias("total_deficit"),
            F.max_by("severity", severity_rank).alias("worst_severity"),
        )
        .where("days >= 2")
        .drop("run")
    )


def find_weekly_shortfalls(records: DataFrame, settings: Settings) -> DataFrame:
    """Return the fully reported rolling 7-day windows with less than the weekly minimum of rest.

    The Maritime Labour Convention sets both a daily and a weekly minimum, and a member can meet the
    first every day yet violate the second. Each day uses its latest record, and is dropped if those
    hours are outside 0-24.
    """
    hours = F.col("rest_hours_actual")
    daily_rest = merge.get_latest_records(
        records, _MEMBER_DAY_KEY, ["rest_hours_actual"]
    ).where(hours.between(0, 24))
    member_window = Window.partitionBy("crew_member_id").orderBy(
        F.unix_date("period_date")
    )
    week_window = member_window.rangeBetween(-6, 0)
    return (
        daily_rest.select(
            "crew_member_id",
            F.col("period_date").alias("week_ending"),
            F.sum(round_half_even(hours, 2).cast("decimal(5,2)"))
            .over(week_window)
            .alias("rest_hours"),
            F.count_if(hours < settings.rest_hours_required)
            .over(week_window)
            .alias("short_days"),
            F.count("*").over(week_window).alias("reported"),
        )
        .where(
            (F.col("reported") == 7)
            & (F.col("rest_hours") < settings.weekly_rest_hours)
        )
        .drop("reported")
    )


def attribute_violations(
    violations: DataFrame, members: DataFrame, settings: Settings
) -> DataFrame:
    """Count the recent violations each vessel reported and those attributed to its KPI.

    The KPI uses a member's current vessel, so a transfer moves violations between vessels and going
    ashore leaves them unattributed. `violations` must include its metadata columns.
    """
    member_violations = get_recent_violations(violations, settings).join(
        members.select("crew_member_id", "vessel_id"), "crew_member_id"
    )
    return (
        member_violations.selectExpr(
            "reporting_vessel_id <> vessel_id AS moved",
            "stack(2, reporting_vessel_id, true, vessel_id, false) AS (vessel_id, reports)",
        )
        .where("vessel_id IS NOT NULL")
        .groupBy("vessel_id")
        .agg(
            F.expr("count_if(reports) AS reported"),
            F.expr("count_if(NOT reports) AS charged"),
            F.expr("count_if(reports AND moved) AS moved_out"),
            F.expr("count_if(reports AND moved IS NULL) AS lost"),
            F.expr("count_if(NOT reports AND moved) AS moved_in"),
        )
    )


def find_unapplied_corrections(
    violations: DataFrame, records: DataFrame, settings: Settings
) -> DataFrame:
    """Return stored violations whose hours later changed at the source; loads miss these updates.

    `violations` must include its metadata columns. `records` is the output of
    `extract.rest_records`.
    """
    stored_violations = violations.selectExpr(
        *_MEMBER_DAY_KEY,
        "rest_hours_actual AS stored_hours",
        "severity",
        "seq AS stored_seq",
    )
    is_withdrawn = F.col("latest_hours") >= settings.rest_hours_required
    return (
        join_dimension(records, stored_violations, _MEMBER_DAY_KEY, "inner")
        .groupBy(*_MEMBER_DAY_KEY, "stored_hours", "severity")
        .agg(
            F.max_by("rest_hours_actual", "seq").alias("latest_hours"),
            F.max_by("fetched_at", "seq").alias("corrected_at"),
            F.expr(
                "max(rest_hours_actual) FILTER (WHERE seq = stored_seq) AS first_hours"
            ),
        )
        .where("latest_hours <> first_hours")
        .drop("first_hours")
        .withColumn("outcome", F.when(is_withdrawn, "withdrawn").otherwise("changed"))
    )


def predict_violation_risk(
    records: DataFrame, settings: Settings, cutoff: date
) -> DataFrame:
    """Predict the probability of a rest violation for each member and day on or after `cutoff`.

    Trains a logistic regression on the days before `cutoff`, using the member's average and most
    recent rest as features. Each day's features use hours from earlier dates only.
    """
    daily_rest = records.groupBy(_MEMBER_DAY_KEY).agg(
        F.min_by("rest_hours_actual", "seq").alias("hours")
    )
    is_violation = F.col("hours") < settings.rest_hours_required
    features = _build_history_features(settings)
    features_df = daily_rest.withColumns(
        {"short_of_rest": is_violation, **features}
    ).drop("hours")
    features_df = materialize(features_df, "rest-features")
    log_odds = _fit_log_odds(
        features_df.where(F.col("period_date") < cutoff), list(features)
    )
    return features_df.where(F.col("period_date") >= cutoff).select(
        *_MEMBER_DAY_KEY, "short_of_rest", effects.sigmoid(log_odds).alias("risk")
    )


def _build_history_features(settings: Settings) -> dict[str, Column]:
    """Build features from a member's rest history.

    `habit` is the smoothed mean deviation from the baseline. `lately` is the last observation's
    deviation from that mean, divided by its age in days.
    """
    history_window = (
        Window.partitionBy("crew_member_id")
        .orderBy("period_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Values of 24 or more, zeros and negatives are placeholders rather than observations.
    is_observed = (F.col("hours") > 0) & (F.col("hours") < 24)
    excess = F.when(
        is_observed,
        F.col("hours") - settings.rest_hours_required - _BASELINE_MARGIN_HOURS,
    )
    mean_excess = F.sum(excess).over(history_window) / (
        F.count(excess).over(history_window) + _PRIOR_DAYS
    )
    last_date = F.max(F.when(is_observed, F.col("period_date"))).over(history_window)
    recent_deviation = (
        F.last(excess, True).over(history_window) - mean_excess
    ) / F.datediff("period_date", last_date)
    return {
        "habit": F.coalesce(mean_excess, F.lit(0.0)),
        "lately": F.coalesce(recent_deviation, F.lit(0.0)),
    }


def _fit_log_odds(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return its log-odds expression, or a constant if a class is missing."""
    class_counts = train_df.selectExpr(
        "count_if(short_of_rest)", "count_if(NOT short_of_rest)"
    )
    n_positive, n_negative = class_counts.first()
    if not n_positive or not n_negative:
        return F.log(F.lit((n_positive + 1) / (n_negative + 1)))
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=25).fit(
        train_df.select(
            F.col("short_of_rest").cast("double").alias("label"),
            array_to_vector(F.array(*feature_cols)).alias("features"),
        )
    )
    weighted_terms = [
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return sum(weighted_terms, F.lit(model.intercept))
