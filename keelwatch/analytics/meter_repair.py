"""Reconstruct each component's true cumulative hours from a faulty meter series.

A meter never decreases and cannot gain more hours than have elapsed. Each violation starts a new
*segment* (the `stretch` column). If the series returns to its previous trend after a reading or a
short segment, those readings have a wrong value or timestamp. If it continues from the new value,
the break is a real reset. Timestamps are repaired first, then values, and finally the hours before
each reset are carried forward.

Almost every component's series fits in one task and is repaired with `whole=True`, using window
functions that share shuffles. The few high-frequency series go through the same steps in buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.numbers import hours_between
from keelwatch.operators.frames import repartition_by_row_count, union_all
from keelwatch.operators.lookup import join_dimension
from keelwatch.operators.meters import dense_components
from keelwatch.operators.ordered import (
    MAX,
    MIN,
    SUM,
    Ordering,
    number_slice,
    time_slice,
    add_previous_row,
    add_running_aggregates,
)
from keelwatch.schema.tables import RUNNING_HOURS
from keelwatch.sources.scratch import materialize

# A date-only or wrong-time-zone timestamp can be off by up to a day without being a fault.
CLOCK_TOLERANCE_HOURS = 25
# Readings that precede a gap longer than this are checked for a wrong year.
LONG_GAP_DAYS = 180
# A decrease of at most this much is treated as noise in the last digit, not as a reset.
JITTER_HOURS = 1
DECIMAL_SHIFT_FACTORS = (10.0, 0.1, 100.0, 0.01)

_KEY_COLUMNS = list(RUNNING_HOURS.key)
_POINT_COLUMNS = ["moment", "hours"]


def repair_readings(readings: DataFrame) -> DataFrame:
    """Return one row per reading with its corrected values. `readings` must include `fetched_at`.

    `repaired_at` and `repaired_value` are the corrected timestamp and meter value. `true_hours` is
    the component's lifetime total, which never decreases. `fault` is null, `wrong_clock`,
    `slipped_digit`, `outlier` (any other misread value) or `reset`.
    """
    projected = readings.select(*_KEY_COLUMNS, "vessel_id", "hours_value", "fetched_at")
    projected = materialize(projected, "readings")
    point_cols = {
        "moment": F.col("recorded_at"),
        "hours": F.col("hours_value").cast("double"),
    }
    row_count = projected.count()
    dense_ids = dense_components(projected)
    is_dense = F.col("component_id").isin(dense_ids).eqNullSafe(True)

    def repair_subset(whole: bool) -> DataFrame:
        def maybe_repartition(series: DataFrame) -> DataFrame:
            return (
                repartition_by_row_count(series, row_count, "component_id")
                if whole
                else series
            )

        subset = maybe_repartition(projected.where(~is_dense if whole else is_dense))
        series = _repair_spikes(
            maybe_repartition(
                _repair_timestamps(subset.withColumns(point_cols), whole)
            ),
            whole,
        )
        series = _repair_boundary_values(_repair_excursions(series, whole), whole)
        return _adjust_for_resets(series, whole)

    return union_all(map(repair_subset, [True, False] if dense_ids else [True])).select(
        "component_id",
        "vessel_id",
        "recorded_at",
        "hours_value",
        F.col("moment").alias("repaired_at"),
        F.col("hours").alias("repaired_value"),
        "true_hours",
        "fault",
    )


def _repair_timestamps(series: DataFrame, whole: bool) -> DataFrame:
    """Replace suspect timestamps with the time at which the meter value fits the series."""
    is_future = F.col("recorded_at") > F.col("fetched_at") + timedelta(
        hours=CLOCK_TOLERANCE_HOURS
    )
    is_before_gap = F.coalesce(
        F.to_date("recorded_at") < F.col("active_since"), F.lit(False)
    )
    ahead_of = F.when(_is_ahead_of_series(), F.col("after.moment")).alias("ahead_of")
    series = _with_segments(series, whole).select(*series.columns, ahead_of)
    flags = {
        "is_future": is_future,
        "doubtful": is_future | is_before_gap | F.isnotnull("ahead_of"),
    }
    if whole:
        has_suspect_rows = F.max("doubtful").over(Window.partitionBy("component_id"))
        flagged = _with_active_since(series, ~is_future).withColumns(flags)
        flagged = materialize(
            flagged.withColumn("has_doubts", has_suspect_rows), "series"
        )
        series = flagged.select(series.columns)
        affected = flagged.where("has_doubts")
    else:
        series = materialize(series, "series")
        active_since = materialize(
            _find_active_since(series.where(~is_future)), "resumed"
        )
        flagged = join_dimension(series, active_since, "component_id").withColumns(
            flags
        )
        suspect_ids = materialize(
            flagged.where("doubtful").select("component_id").distinct(), "doubted"
        )
        affected = join_dimension(flagged, suspect_ids, "component_id", "left_semi")
    corrections = materialize(_estimate_timestamps(affected, whole), "moves")
    return series.join(corrections, _KEY_COLUMNS, "left").withColumns(
        {
            "moment": F.coalesce("moved_to", "recorded_at"),
            "fault": F.when(F.col("moved_to").isNotNull(), "wrong_clock"),
        }
    )


def _with_segments(series: DataFrame, whole: bool) -> DataFrame:
    """Add the preceding reading as `previous`, plus columns describing each reading's segment.

    `before` and `after` are the nearest points of the adjacent segments. `is_minor` is true if
    either of those segments is longer. `factor` is the decimal shift that aligns a minor segment
    with them, or null if there is none.
    """
    previous = F.col("previous")
    point = F.struct(*_POINT_COLUMNS)
    # Consecutive readings with an extra digit grow faster than elapsed time but form one segment.
    is_scaled_up = (
        _is_plausible(
            _scale_point(previous, min(DECIMAL_SHIFT_FACTORS)),
            _scale_point(point, min(DECIMAL_SHIFT_FACTORS)),
        )
        & (point.hours < 2 * previous.hours)
        & ~_is_plausible(point, F.col("following"))
    )
    is_break = ~_is_plausible(previous, point) & ~is_scaled_up
    with_neighbours = add_previous_row(
        series, _order_by_time(whole), _POINT_COLUMNS, following=True
    )
    segmented = add_running_aggregates(
        with_neighbours, _order_by_time(whole), {"stretch": (SUM, is_break.cast("int"))}
    )
    segment_aggs = {"size": F.count("*"), "first": F.min(point), "last": F.max(point)}
    before = F.col("earlier.last")
    after = F.col("later.first")
    is_minor = F.col("size") < F.greatest("earlier.size", "later.size")

    def fits_when_scaled(factor: float) -> Column:
        first = _scale_point(F.col("first"), factor)
        last = _scale_point(F.col("last"), factor)
        return (
            (before.isNull() | _is_plausible(before, first))
            & _is_plausible(first, last)
            & (after.isNull() | _is_plausible(last, after))
        )

    factor = F.when(
        is_minor,
        F.coalesce(
            *[F.when(fits_when_scaled(shift), shift) for shift in DECIMAL_SHIFT_FACTORS]
        ),
    )
    segment_cols = {
        "before": before,
        "after": after,
        "is_minor": is_minor,
        "factor": factor,
    }
    if whole:
        window = Window.partitionBy("component_id").orderBy("stretch")
        current_stats = {
            name: value.over(window.rangeBetween(0, 0))
            for name, value in segment_aggs.items()
        }
        adjacent_stats = {
            name: F.first(F.struct(*segment_aggs)).over(
                window.rangeBetween(offset, offset)
            )
            for name, offset in (("earlier", -1), ("later", 1))
        }
        annotated = (
            segmented.withColumns(current_stats)
            .withColumns(adjacent_stats)
            .withColumns(segment_cols)
        )
        return annotated.drop(*current_stats, *adjacent_stats)

    segmented = materialize(segmented, "stretches")
    segments = segmented.groupBy("component_id", "stretch").agg(
        *[value.alias(name) for name, value in segment_aggs.items()]
    )
    segment_order = Ordering(["component_id"], ["stretch"], number_slice("stretch"))
    annotated = (
        add_previous_row(segments, segment_order, list(segment_aggs), following=True)
        .withColumnsRenamed({"previous": "earlier", "following": "later"})
        .withColumns(segment_cols)
        .select("component_id", "stretch", *segment_cols)
    )
    return join_dimension(
        segmented, annotated.where("is_minor IS NOT NULL"), ["component_id", "stretch"]
    )


def _is_ahead_of_series() -> Column:
    """Check whether a reading exceeds the next segment, suggesting its timestamp is too early."""
    after = F.col("after")
    is_isolated = F.col("is_minor") | _is_plausible(F.col("previous"), after)
    is_higher = F.col("hours") > after.hours + JITTER_HOURS
    return (is_higher & is_isolated & F.isnull("factor")).eqNullSafe(True)


def _estimate_timestamps(series: DataFrame, whole: bool) -> DataFrame:
    """Estimate `moved_to` for suspect readings by interpolating between trusted readings.

    A reading from before a long gap may be valid if it is no higher than all later readings, so it
    is not moved. If a timestamp appears too early, its estimate must fall between the reading it is
    ahead of and its own fetch time.
    """
    trusted_point = F.when(
        ~F.col("doubtful"), F.struct("hours", F.col("recorded_at").alias("moment"))
    )
    hours_asc = Ordering(
        ["component_id"], ["hours", F.desc("doubtful"), "recorded_at"], whole=whole
    )
    hours_desc = replace(hours_asc, by=[F.desc("hours"), "doubtful", "recorded_at"])
    series = add_running_aggregates(series, hours_asc, {"below": (MAX, trusted_point)})
    series = add_running_aggregates(
        series, hours_desc, {"above": (MIN, trusted_point)}, keep=F.col("doubtful")
    )

    below = F.col("below")
    above = F.col("above")
    hours = F.col("hours")
    fraction = (hours - below.hours) / (above.hours - below.hours)
    interpolated = _add_hours(
        below.moment, fraction * hours_between(below.moment, above.moment)
    )
    # Beyond the end of the series, the elapsed time is at least the hours that the meter gained.
    hours_gained = F.least(
        hours - below.hours, hours_between(below.moment, F.col("fetched_at"))
    )
    before_first = above.moment - timedelta(seconds=1)
    extrapolated = F.coalesce(
        _add_hours(below.moment, hours_gained), before_first, "fetched_at"
    )
    latest = F.col("fetched_at") + timedelta(hours=CLOCK_TOLERANCE_HOURS)
    earliest = F.coalesce("ahead_of", "recorded_at")
    is_feasible = F.col("is_future") | interpolated.between(earliest, latest)
    moved_to = F.when(_is_plausible(below, above) & is_feasible, interpolated)
    moved_to = moved_to.when(F.col("is_future"), extrapolated)
    return series.select(*_KEY_COLUMNS, moved_to.alias("moved_to"))


def _find_active_since(series: DataFrame) -> DataFrame:
    """Return the day readings resumed, for components with a few readings before a long gap.

    If most readings precede the gap, they are treated as valid history from before a lay-up.
    """
    daily_counts = series.groupBy(
        "component_id", F.to_date("recorded_at").alias("day")
    ).count()
    day_window = Window.partitionBy("component_id").orderBy("day")
    prior_count = F.sum("count").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total_count = F.sum("count").over(Window.partitionBy("component_id"))
    gap_days = F.datediff("day", F.lag("day").over(day_window))
    return (
        daily_counts.withColumn(
            "resumes", (gap_days > LONG_GAP_DAYS) & (2 * prior_count < total_count)
        )
        .where("resumes")
        .groupBy("component_id")
        .agg(F.max("day").alias("active_since"))
    )


def _with_active_since(series: DataFrame, counts: Column) -> DataFrame:
    """Add `active_since` to unbucketed series, using only readings where `counts` is true.

    This is the window-function equivalent of `_find_active_since`.
    """
    component_window = Window.partitionBy("component_id")
    day = F.when(counts, F.to_date("recorded_at"))
    prior_window = component_window.orderBy("recorded_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    gap_days = F.datediff(day, F.max(day).over(prior_window))
    is_in_first_half = 2 * F.count(day).over(prior_window) < F.count(day).over(
        component_window
    )
    with_gap_ends = series.withColumn(
        "active_since", F.when((gap_days > LONG_GAP_DAYS) & is_in_first_half, day)
    )
    return with_gap_ends.withColumn(
        "active_since", F.max("active_since").over(component_window)
    )


def _repair_spikes(series: DataFrame, whole: bool) -> DataFrame:
    """Correct readings that fall outside the range of two mutually consistent neighbours."""
    previous = F.col("previous")
    following = F.col("following")
    hours = F.col("hours")

    def is_within_tolerance(value: Column) -> Column:
        return value.between(
            previous.hours - JITTER_HOURS, following.hours + JITTER_HOURS
        )

    is_out_of_range = ~hours.between(previous.hours, following.hours)
    is_jitter = is_within_tolerance(hours)
    estimate = F.coalesce(
        F.when(is_jitter, hours), "unslipped", _interpolate_value(previous, following)
    )
    return _apply_corrections(
        add_previous_row(
            series, _order_by_time(whole), _POINT_COLUMNS, following=True
        ).withColumns(
            {
                "is_wrong": _is_plausible(previous, following) & is_out_of_range,
                "unslipped": F.when(
                    ~is_jitter, _fix_decimal_shift(is_within_tolerance)
                ),
                "supported": _is_plausible(previous, following)
                | _is_consistent_with_neighbour(hours),
            }
        ),
        F.least(F.greatest(estimate, previous.hours), following.hours),
    )


def _repair_excursions(series: DataFrame, whole: bool) -> DataFrame:
    """Correct short segments that are internally consistent but deviate from the series."""
    before, after = F.col("before"), F.col("after")
    returns_to_trend = F.col("is_minor") & _is_plausible(before, after)
    flagged = _with_segments(series, whole).withColumns(
        {
            "unslipped": F.round(F.col("hours") * F.col("factor"), 2),
            "is_wrong": returns_to_trend | F.isnotnull("factor"),
        }
    )
    estimate = F.coalesce("unslipped", _interpolate_value(before, after))
    return _apply_corrections(flagged, estimate).select(series.columns)


def _repair_boundary_values(series: DataFrame, whole: bool) -> DataFrame:
    """Correct misread values that have a reliable neighbour on only one side.

    This covers a series' first and last readings, and those next to a reset or another misread
    value.
    """
    previous = F.col("previous")
    following = F.col("following")
    hours = F.col("hours")
    anchor = F.when(previous.supported, previous).when(following.supported, following)
    is_possible_reset = following.isNull() & _is_plausible_reset()
    is_inconsistent = anchor.isNotNull() & ~_is_consistent_with_neighbour(hours)
    is_wrong = is_inconsistent & (F.col("unslipped").isNotNull() | ~is_possible_reset)
    return _apply_corrections(
        add_previous_row(
            series,
            _order_by_time(whole),
            [*_POINT_COLUMNS, "supported"],
            following=True,
        )
        .withColumn(
            "unslipped",
            F.when(is_inconsistent, _fix_decimal_shift(_is_consistent_with_neighbour)),
        )
        .withColumn("is_wrong", is_wrong),
        F.coalesce("unslipped", anchor.hours),
    )


def _adjust_for_resets(series: DataFrame, whole: bool) -> DataFrame:
    """Add `true_hours`: the meter value plus the cumulative offset from all breaks so far."""
    series = series.withColumn("hours", F.col("hours").cast("decimal(12,2)"))
    previous = F.col("previous")
    hours = F.col("hours")
    is_break = previous.isNotNull() & ~_is_plausible(
        previous, F.struct(*_POINT_COLUMNS)
    )
    is_reset = is_break & (F.abs(hours - previous.hours) > JITTER_HOURS)
    # A new meter shows the hours run since the last reading. For a used meter they are unknown.
    hours_since_reset = F.when(is_reset & _is_plausible_reset(), hours).otherwise(0)
    offset = F.when(is_break, previous.hours - hours + hours_since_reset)
    with_offsets = add_previous_row(
        series, _order_by_time(whole), _POINT_COLUMNS
    ).withColumns(
        {"lost": offset, "fault": F.coalesce("fault", F.when(is_reset, "reset"))}
    )
    totals = add_running_aggregates(
        with_offsets, _order_by_time(whole), {"carried": (SUM, F.col("lost"))}
    )
    true_hours = hours + F.coalesce("carried", F.lit(0))
    return totals.withColumn("true_hours", true_hours.cast("decimal(20,2)"))


def _order_by_time(whole: bool) -> Ordering:
    return Ordering(
        ["component_id"], ["moment", "recorded_at"], time_slice("moment"), whole
    )


def _is_plausible(earlier: Column, later: Column) -> Column:
    """Check whether both points could come from the same meter. False if either is null."""
    max_increase = hours_between(earlier.moment, later.moment) + CLOCK_TOLERANCE_HOURS
    return F.coalesce(
        (later.hours - earlier.hours).between(0, max_increase), F.lit(False)
    )


def _scale_point(point: Column, factor: float) -> Column:
    return F.struct(
        point.moment.alias("moment"), (point.hours / (1 / factor)).alias("hours")
    )


def _interpolate_value(earlier: Column, later: Column) -> Column:
    """Linearly interpolate the meter value at the reading's timestamp between two points."""
    elapsed = hours_between(earlier.moment, F.col("moment"))
    fraction = F.try_divide(elapsed, hours_between(earlier.moment, later.moment))
    return earlier.hours + F.coalesce(fraction, F.lit(0)) * (
        later.hours - earlier.hours
    )


def _is_consistent_with_neighbour(value: Column) -> Column:
    point = F.struct("moment", value.alias("hours"))
    return _is_plausible(F.col("previous"), point) | _is_plausible(
        point, F.col("following")
    )


def _is_plausible_reset() -> Column:
    """Check whether a meter reset to zero at the previous reading could have reached this value."""
    zero_point = F.struct(
        F.col("previous.moment").alias("moment"), F.lit(0).alias("hours")
    )
    return _is_plausible(zero_point, F.struct(*_POINT_COLUMNS))


def _fix_decimal_shift(predicate: Callable[[Column], Column]) -> Column:
    """Return the first decimal-shifted value that satisfies `predicate`, or null if none does."""
    candidates = [
        F.round(F.col("hours") * factor, 2) for factor in DECIMAL_SHIFT_FACTORS
    ]
    return F.coalesce(*[F.when(predicate(value), value) for value in candidates])


def _apply_corrections(series: DataFrame, replacement: Column) -> DataFrame:
    """Replace the value and record the fault type for rows flagged `is_wrong`."""
    is_wrong = F.col("is_wrong")
    fault = F.when(F.col("unslipped").isNotNull(), "slipped_digit").otherwise("outlier")
    return series.withColumns(
        {
            "hours": F.when(is_wrong, replacement).otherwise(F.col("hours")),
            "fault": F.coalesce("fault", F.when(is_wrong, fault)),
        }
    ).drop("previous", "following", "is_wrong", "unslipped")


def _add_hours(moment: Column, hours: Column) -> Column:
    return F.timestamp_micros(
        F.unix_micros(moment) + (hours * 3_600_000_000).cast("bigint")
    )
