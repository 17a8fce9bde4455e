"""Test sketch error bounds, and that models beat baselines on held-out data without leakage."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from keelwatch import DerivedTables, Landing
from keelwatch.analytics import maintenance, rest, voyages
from keelwatch.plans.extract import rest_records
from keelwatch.queries import analysis, inspection
from keelwatch.queries.cross_check import build_sql_statements
from keelwatch.schema import tables
from tests.comparison import open_feeds

SQL = build_sql_statements()


@pytest.fixture
def exact(sample_folder):
    database = open_feeds(sample_folder)
    return lambda name, columns: database.sql(SQL[name]).select(columns).fetchall()


@pytest.fixture
def sample(spark, sample_folder, settings):
    return DerivedTables(Landing.open(spark, sample_folder), settings)


def assert_is_percentile(estimate, values, quantile):
    sorted_values = sorted(values)
    ranks = range(
        bisect_left(sorted_values, estimate) + 1,
        bisect_right(sorted_values, estimate) + 1,
    )
    assert any(
        abs(rank - quantile * len(sorted_values)) <= 0.01 * len(sorted_values) + 1
        for rank in ranks
    )


def area_under_curve(predictions, label_col):
    labeled = predictions.dropna(subset=[label_col])
    is_positive = labeled[label_col].astype(bool)
    rank_sum = labeled["risk"].rank()[is_positive].sum()
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / n_positive / n_negative


def test_route_percentiles(spark, sample_folder, exact):
    durations = defaultdict(list)
    for origin, destination, days in exact(
        "load_voyages", "departure_port, arrival_port, duration_days"
    ):
        if origin and destination and days and days > 0:
            durations[origin, destination].append(days)
    routes = analysis.approx_route_durations(spark, sample_folder).collect()
    assert {row[:2]: row.voyages for row in routes} == {
        k: len(v) for k, v in durations.items()
    }
    for row in routes:
        assert_is_percentile(row.median_days, durations[row[:2]], 0.5)
        assert_is_percentile(row.p90_days, durations[row[:2]], 0.9)


def test_delivery_lag(spark, sample_folder, exact):
    events = {
        "running_hours": exact("winning_readings", "recorded_at, fetched_at"),
        "rest_hours": exact("winning_violations", "period_date::TIMESTAMP, fetched_at"),
    }
    lags = defaultdict(list)
    late_counts = defaultdict(int)
    for entity, timestamps in events.items():
        for event_time, fetched_at in timestamps:
            lags[entity, fetched_at.date()].append(
                (fetched_at - event_time).total_seconds() / 3600
            )
            late_counts[entity, fetched_at.date()] += (
                fetched_at.date() - event_time.date()
            ).days > 7
    actual = {
        row[:2]: row
        for row in inspection.approx_delivery_lag(spark, sample_folder).collect()
    }
    assert actual.keys() == lags.keys()
    for key, row in actual.items():
        assert (row.new_rows, row.beyond_window) == (len(lags[key]), late_counts[key])
        for estimate, quantile in zip(row[-3:], (0.5, 0.9, 0.99)):
            assert_is_percentile(estimate, lags[key], quantile)


def test_reporting_coverage(spark, sample_folder, exact):
    vessels = defaultdict(set)
    components = defaultdict(set)
    readings = exact("reading_records", "recorded_at::DATE, vessel_id, component_id")
    for day, vessel_id, component_id in readings:
        vessels[day].add(vessel_id)
        components[day].add(component_id)
    rows = inspection.approx_reporting_coverage(spark, sample_folder).collect()
    assert {row.reading_date for row in rows} == vessels.keys() - {None}
    for day, *estimates in rows:
        weekly_components = set().union(
            *[components[day - timedelta(days=days_ago)] for days_ago in range(7)]
        )
        exact_counts = [len(vessels[day]), len(components[day]), len(weekly_components)]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_lateness_model_meets_auc_threshold_without_label_leakage(sample, settings):
    jobs_df = sample.read(tables.MAINTENANCE_JOBS)
    cutoff = settings.day(-20)
    predictions = (
        maintenance.predict_lateness_risk(jobs_df, settings, cutoff)
        .orderBy("job_id")
        .toPandas()
    )
    assert predictions["risk"].between(0, 1).all()
    assert area_under_curve(predictions, "missed") > 0.66

    masked_df = jobs_df.withColumn(
        "closed_at", F.when(F.col("due_date") < cutoff, F.col("closed_at"))
    )
    masked_predictions = (
        maintenance.predict_lateness_risk(masked_df, settings, cutoff)
        .orderBy("job_id")
        .toPandas()
    )
    assert list(masked_predictions["risk"]) == pytest.approx(list(predictions["risk"]))


def test_duration_model_beats_mean_baseline_without_label_leakage(sample, settings):
    voyages_df = sample.read(tables.VOYAGES)
    cutoff = settings.midnight(-20)
    predictions = (
        voyages.predict_durations(voyages_df, cutoff).orderBy("voyage_id").toPandas()
    )
    assert (predictions["predicted_days"] > 0).all()
    actual = predictions["actual_days"].astype(float).where(lambda days: days > 0)
    mae = (
        predictions[["predicted_days", "baseline_days"]]
        .sub(actual, axis="index")
        .abs()
        .mean()
    )
    assert mae["predicted_days"] < 0.7 * mae["baseline_days"]

    is_before_cutoff = F.col("departure_date") < cutoff
    label_cols = ("arrival_date", "duration_days")
    masked_df = voyages_df.withColumns(
        {name: F.when(is_before_cutoff, F.col(name)) for name in label_cols}
    )
    masked_predictions = (
        voyages.predict_durations(masked_df, cutoff).orderBy("voyage_id").toPandas()
    )
    assert list(masked_predictions["predicted_days"]) == pytest.approx(
        list(predictions["predicted_days"])
    )


def test_rest_model_meets_auc_threshold_without_lookahead(
    spark, sample_folder, settings
):
    records_df = rest_records(Landing.open(spark, sample_folder))
    cutoff = settings.day(-10)
    sort_cols = ["period_date", "crew_member_id"]
    predictions = (
        rest.predict_violation_risk(records_df, settings, cutoff)
        .orderBy(sort_cols)
        .toPandas()
    )
    assert predictions["risk"].between(0, 1).all()
    assert area_under_curve(predictions, "short_of_rest") > 0.76

    mask_start = settings.day(-5)
    masked_hours = F.when(
        F.col("period_date") < mask_start, F.col("rest_hours_actual")
    ).otherwise(1.0)
    masked_predictions_df = rest.predict_violation_risk(
        records_df.withColumn("rest_hours_actual", masked_hours), settings, cutoff
    )
    masked_predictions = (
        masked_predictions_df.where(F.col("period_date") <= mask_start)
        .orderBy(sort_cols)
        .toPandas()
    )
    assert list(masked_predictions["risk"]) == pytest.approx(
        list(predictions["risk"][: len(masked_predictions)])
    )


def test_models_handle_empty_training_set(spark, small_folder, small_store, settings):
    cutoff = settings.day(-400)
    job_risk_df = maintenance.predict_lateness_risk(
        small_store.read(tables.MAINTENANCE_JOBS), settings, cutoff
    )
    assert [row.risk for row in job_risk_df.collect()] == [0.5] * 2
    rest_risk_df = rest.predict_violation_risk(
        rest_records(Landing.open(spark, small_folder)), settings, cutoff
    )
    assert [row.risk for row in rest_risk_df.collect()] == [0.5] * 3
    durations_df = voyages.predict_durations(
        small_store.read(tables.VOYAGES), settings.midnight(-400)
    )
    assert [row[2:] for row in durations_df.collect()] == [(None, None)] * 2
