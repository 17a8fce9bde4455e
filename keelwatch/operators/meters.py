"""Hour meter operators: compute deltas between a component's consecutive readings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.operators.frames import union_all
from keelwatch.operators.ordered import (
    Ordering,
    time_slice,
    add_previous_row,
    add_previous_row_skewed,
)
from keelwatch.schema.tables import RUNNING_HOURS

PAIRING_COLUMNS = ("is_first", "previous_hours")

_HOURS_CHANGE_SQL = "hours_value - previous.hours_value"
_DELTA_HOURS_SQL = (
    f"try_cast({_HOURS_CHANGE_SQL} AS {RUNNING_HOURS.columns['delta_hours']})"
)

# Decode a meter's `days` bitmap into an array of days since the Unix epoch.
_READING_DAYS_SQL = """flatten(transform(map_entries(days), span -> filter(
    sequence(64 * span.key, 64 * span.key + 63), d -> getbit(span.value, d & 63) = 1)))"""

_DENSE_READINGS = 1_000_000
_MAX_DENSE_COMPONENTS = 5000
_SAMPLED_SHARE = 1e-4


def build_meter_ordering(within: Sequence[str] = ()) -> Ordering:
    """Return an ordering of each component's readings by time, across all vessels."""
    return Ordering(
        [*within, "component_id"], ["recorded_at"], time_slice("recorded_at")
    )


def dense_components(rows: DataFrame) -> list[str]:
    """Return the components with roughly a million readings or more, based on a small sample."""
    return estimate_reading_stats(rows)[0]


def estimate_reading_stats(
    rows: DataFrame, parse: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> tuple[list[str], int]:
    """Estimate the `dense_components` and the total row count from a single sample.

    `parse` adds `component_id` to the sampled rows. Only the top `_MAX_DENSE_COMPONENTS` are
    returned, so a component cut off by that limit has at most 1 / `_MAX_DENSE_COMPONENTS` of all rows.
    """
    sample_counts_df = (
        parse(rows.sample(_SAMPLED_SHARE, seed=0)).groupBy("component_id").count()
    )
    is_dense = F.isnotnull("component_id") & (
        F.col("count") >= _DENSE_READINGS * _SAMPLED_SHARE
    )
    dense_counts = F.collect_list(F.when(is_dense, F.struct("count", "component_id")))
    top_ids = F.slice(F.sort_array(dense_counts, asc=False), 1, _MAX_DENSE_COMPONENTS)[
        "component_id"
    ]
    component_ids, sample_size = sample_counts_df.agg(top_ids, F.sum("count")).first()
    return component_ids, round((sample_size or 0) / _SAMPLED_SHARE)


def add_deltas(
    readings: DataFrame, within: Sequence[str] = (), dense: Sequence[str] | None = None
) -> DataFrame:
    """Add `change_hours`, the exact difference from the component's previous reading.

    `delta_hours` is set to the same value, or to null if it overflows the stored column type.
    Passing the `dense_components` as `dense` does not change the result, but saves a shuffle.
    """
    ordering = build_meter_ordering(within)
    if dense is None:
        paired_df = add_previous_row(readings, ordering, ["hours_value"])
    else:
        is_dense = F.col("component_id").isin(*dense) if dense else None
        paired_df = add_previous_row_skewed(
            readings, ordering, ["hours_value"], is_dense
        )
    delta_cols = {
        "delta_hours": F.expr(_DELTA_HOURS_SQL),
        "change_hours": F.expr(_HOURS_CHANGE_SQL),
    }
    return paired_df.withColumns(delta_cols).drop("previous")


def add_pairing_columns(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the `PAIRING_COLUMNS` to a feed's records, using a single sort per component.

    `is_first` flags the one record with the lowest seq for each timestamp. `previous_hours` is the
    value of the closest preceding flagged record.
    """
    window = Window.partitionBy("component_id", *within).orderBy("recorded_at", "seq")
    is_first = ~F.lag("recorded_at").over(window).eqNullSafe(F.col("recorded_at"))
    last_flagged_hours = F.last(
        F.when(F.col("is_first"), F.col("hours_value")), ignorenulls=True
    )
    previous_hours = last_flagged_hours.over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return records.withColumn("is_first", is_first).withColumn(
        "previous_hours", previous_hours
    )


def compute_initial_deltas(deduped_df: DataFrame) -> DataFrame:
    """Return the result of `compute_delta_changes` for an empty table.

    The input must hold the `is_first` records of each component's full history.
    """
    previous_hours = (
        F.col("previous_hours")
        .cast(RUNNING_HOURS.columns["hours_value"])
        .alias("hours_value")
    )
    delta_cols = {
        "delta_hours": F.expr(_DELTA_HOURS_SQL),
        "change_hours": F.expr(_HOURS_CHANGE_SQL),
    }
    paired_df = deduped_df.withColumns(
        {"previous": F.struct(previous_hours), "is_fresh": F.lit(True)}
    )
    return paired_df.withColumns(delta_cols).drop("previous")


def compute_delta_changes(
    batch_df: DataFrame,
    stored_df: DataFrame | None = None,
    *,
    recompute: bool = False,
    dense: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows to upsert when merging a batch into the stored readings.

    These are the new readings with their deltas (flagged `is_fresh`), and the stored readings
    directly after them whose delta changes. A null delta is always backfilled. A delta made stale
    by a late-arriving reading is only corrected with `recompute`. `stored_df` only needs the
    readings at and adjacent to the batch's keys. Either side may have a few duplicates per key,
    in which case the lowest seq is kept, with nulls last. Passing the `dense_components` of both
    sides as `dense` saves a shuffle and a sort for all other components.
    """
    combined_df = batch_df.drop(*PAIRING_COLUMNS).withColumn("is_fresh", F.lit(True))
    if stored_df is not None:
        combined_df = union_all(
            [combined_df, stored_df.withColumn("is_fresh", F.lit(False))]
        )
    delta_sql = (
        _DELTA_HOURS_SQL if recompute else f"coalesce(delta_hours, {_DELTA_HOURS_SQL})"
    )
    dedup_order = ["is_fresh", F.asc_nulls_last("seq")]
    sliced = build_meter_ordering()
    unsliced = replace(build_meter_ordering(), whole=True)
    if dense:
        is_dense = F.col("component_id").isin(*dense)
        splits = [
            (combined_df.where(is_dense), sliced),
            (combined_df.where(~is_dense), unsliced),
        ]
    else:
        splits = [(combined_df, sliced if dense is None else unsliced)]
    lag_cols = ["hours_value", "is_fresh"]
    return (
        union_all(
            add_previous_row(*split, lag_cols, first_by=dedup_order) for split in splits
        )
        .where(
            f"is_fresh OR (previous.is_fresh AND delta_hours IS DISTINCT FROM {delta_sql})"
        )
        .withColumns(
            {
                "delta_hours": F.expr(delta_sql),
                "change_hours": F.expr(_HOURS_CHANGE_SQL),
            }
        )
        .drop("previous")
    )


def add_adjacent_readings(records: DataFrame) -> DataFrame:
    """Keep each key's first record by `run` and seq, and add the adjacent readings' value and run."""
    first_record = F.min_by(
        F.struct(*records.columns), F.struct("run", F.isnull("seq"), "seq")
    )
    deduped_df = (
        records.groupBy(*RUNNING_HOURS.key)
        .agg(first_record.alias("first"))
        .select("first.*")
    )
    return add_previous_row(
        deduped_df, build_meter_ordering(), ["hours_value", "run"], following=True
    )


def compute_delta_changes_by_run(series_df: DataFrame) -> DataFrame:
    """Compute the delta changes of consecutive runs, recording each change's run in `filled_in`.

    `series_df` is the staged output of `add_adjacent_readings`, where stored readings have run 0.
    A reading that arrives before its final predecessor takes the first interim delta that fits the
    column type. That delta can only come from a reading whose own successor has not arrived yet.
    So only readings with a pending neighbour are exploded into one row per run, and only for the
    runs in which that neighbour is pending.
    """
    key_cols = list(RUNNING_HOURS.key)
    last_run_sql = "greatest(previous.run, following.run) - 1"
    pending_df = series_df.where(f"run <= {last_run_sql}").selectExpr(
        *key_cols,
        "hours_value",
        "previous.run AS awaited",
        f"explode(sequence(run, {last_run_sql})) AS run",
    )
    interim_previous_df = (
        add_previous_row(pending_df, build_meter_ordering(["run"]), ["hours_value"])
        .where(f"run < awaited AND {_DELTA_HOURS_SQL} IS NOT NULL")
        .groupBy(key_cols)
        .agg(F.expr("min_by(struct(previous.hours_value, run), run) AS stand_in"))
    )
    return (
        series_df.where("run > 0 OR (previous.run > 0 AND delta_hours IS NULL)")
        .join(interim_previous_df, key_cols, "left")
        .withColumn("previous", F.coalesce("stand_in", "previous"))
        .withColumns(
            {
                "delta_hours": F.expr(_DELTA_HOURS_SQL),
                "change_hours": F.expr(_HOURS_CHANGE_SQL),
            }
        )
        .selectExpr(
            "*", "run > 0 AS is_fresh", "greatest(run, previous.run, 1) AS filled_in"
        )
        .where("is_fresh OR delta_hours IS NOT NULL")
        .drop("previous", "following", "stand_in", "run")
    )


def summarize(readings: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Aggregate readings into each meter's state: its latest reading and a bitmap of reading days.

    `earlier` is a previous state to merge in. It may already include some of these readings.
    """
    meter_key = ["component_id", "vessel_id"]
    epoch_day_sql = "unix_date(date(recorded_at))"
    columns = [*meter_key, "recorded_at", "hours_value"]
    spans_df = readings.selectExpr(
        *columns,
        f"shiftright({epoch_day_sql}, 6) AS span",
        f"shiftleft(1L, {epoch_day_sql} & 63) AS bits",
    )
    if earlier is not None:
        spans_df = spans_df.unionByName(
            earlier.selectExpr(*columns, "explode(days) AS (span, bits)")
        )
    latest_aggs = F.max("recorded_at").alias("recorded_at"), _latest_value(
        "hours_value"
    )
    days_bitmap = F.map_from_entries(
        F.array_sort(F.collect_list(F.struct("span", "bits")))
    )
    per_span_df = spans_df.groupBy(*meter_key, "span").agg(
        *latest_aggs, F.bit_or("bits").alias("bits")
    )
    return per_span_df.groupBy(meter_key).agg(*latest_aggs, days_bitmap.alias("days"))


def get_reading_days(state_df: DataFrame) -> DataFrame:
    """Return `component_id` and the date, as `recorded_at`, for each day a meter has a reading."""
    return _explode_days(state_df, _READING_DAYS_SQL)


def get_days_to_scan(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the reading days that may contain a batch's keys or their adjacent readings.

    A reading newer than its component's latest needs no scan, as the state holds that latest one.
    Each meter's bitmap is decoded once and merged with the days of its late readings, so the cost
    grows with the sum of the two rather than their product.
    """
    epoch_day = F.unix_date(F.to_date("recorded_at")).alias("day")
    daily_df = batch_df.groupBy("component_id", epoch_day).agg(
        F.min("recorded_at").alias("earliest")
    )
    batch_days_df = daily_df.groupBy("component_id").agg(
        F.expr("collect_list((day, earliest)) AS sent")
    )
    late_days_sql = "transform(filter(sent, own -> own.earliest <= recorded_at), own -> own.day) AS late"
    # Double each day number so that the lowest bit can flag days with a late reading.
    merged_days_sql = """sort_array(concat(
        transform(array_except(known, late), d -> 2 * d), transform(late, d -> 2 * d + 1)))"""
    adjacent_days_sql = """filter(merged, (d, i) ->
        d & 1 = 1 OR get(merged, i - 1) & 1 = 1 OR get(merged, i + 1) & 1 = 1)"""
    meter_days_df = (
        batch_days_df.join(state_df, "component_id")
        .where("array_min(sent.earliest) <= recorded_at")
        .selectExpr("component_id", late_days_sql, f"{_READING_DAYS_SQL} AS known")
        .withColumn("merged", F.expr(merged_days_sql))
    )
    return _explode_days(
        meter_days_df,
        f"array_intersect(known, transform({adjacent_days_sql}, d -> shiftright(d, 1)))",
    )


def prune_history(
    readings: DataFrame, since: datetime, within: Sequence[str] = ()
) -> DataFrame:
    """Keep readings from `since` onwards, plus the latest earlier one per component and vessel.

    Latest values and deltas from `since` onwards depend only on these rows. Older history is
    aggregated away so that it does not have to be sorted.
    """
    recent_timestamp = F.when(
        F.col("recorded_at") >= since, F.col("recorded_at")
    ).alias("_instant")
    return (
        readings.groupBy(*within, "component_id", "vessel_id", recent_timestamp)
        .agg(F.max("recorded_at").alias("recorded_at"), _latest_value("hours_value"))
        .drop("_instant")
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each component and vessel."""
    return readings.groupBy("component_id", "vessel_id").agg(
        F.max("recorded_at").alias("recorded_at"),
        _latest_value("hours_value"),
        _latest_value("delta_hours"),
    )


def _latest_value(column: str) -> Column:
    return F.max_by(column, "recorded_at").alias(column)


def _explode_days(meters_df: DataFrame, days: str) -> DataFrame:
    exploded_df = meters_df.selectExpr("component_id", f"explode({days}) AS number")
    return exploded_df.selectExpr(
        "component_id", "date_from_unix_date(number) AS recorded_at"
    )
