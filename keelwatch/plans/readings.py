"""Store meter readings with their deltas, and maintain the per-meter state table.

Readings are partitioned by day and bucketed by a hash of their component. `METER_STATE` holds each
meter's latest reading and the days on which it has readings. An in-order reading therefore scans no
stored readings, and a late-arriving one scans only its own bucket of the adjacent days.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keelwatch.operators import constraints, merge, meters
from keelwatch.operators.bloom import bloom_semi_join
from keelwatch.operators.constraints import LANE, TableReader
from keelwatch.operators.frames import repartition_by_row_count, union_all
from keelwatch.operators.ordered import time_slice
from keelwatch.plans.changes import ChangeCounts, write_changes
from keelwatch.schema import feeds
from keelwatch.schema.tables import COMPONENTS, METER_STATE, RUNNING_HOURS, Table
from keelwatch.sources import partitions
from keelwatch.sources.partitions import Partitions
from keelwatch.sources.payloads import read_fields
from keelwatch.sources.pruning import read_candidate_rows, is_broadcastable
from keelwatch.sources.scratch import materialize_temporarily
from keelwatch.sources.store import Store, TableVersion

log = logging.getLogger(__name__)

_COUNT_CONDITIONS = {
    "inserted": "is_fresh",
    "revised_deltas": "NOT is_fresh",
    "oversized_deltas": "change_hours IS NOT NULL AND delta_hours IS NULL",
    "changed": "true",
}
# Commit metadata keys. The readings table records the version since which no rows have been
# deleted, and the state table records the readings version it was computed from.
_GROWN_SINCE_KEY = "grown_since"
_READINGS_KEY = "readings"


def estimate_feed_stats(raw: DataFrame) -> tuple[list[str], int]:
    """Run `meters.estimate_reading_stats` on landed readings, parsing only a small sample."""
    component_fields = feeds.RUNNING_HOURS.fields[:1]
    return meters.estimate_reading_stats(
        raw, lambda sample: read_fields(sample, component_fields)
    )


def validate_and_pair(
    records: DataFrame,
    read_table: TableReader,
    dense: Sequence[str],
    row_count: int = 0,
    hash_components: bool = False,
) -> DataFrame:
    """Apply `constraints.add_validation_columns` and `meters.add_pairing_columns` to readings.

    The component lookup, deduplication and previous-reading lookup all need records partitioned by
    component, so they share a single shuffle. Records of the skewed components in `dense`, which may
    be many duplicates of one record, are salted across partitions instead. An approximate
    `row_count` sizes the shuffle so that the sort tasks stay small.

    `hash_components` uses a shuffle hash join for the component lookup, avoiding a second sort in
    each task. Each task's component ids must then fit in memory, which holds as long as they do not
    outnumber the records.
    """
    num_salts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_if_skewed(salt: int | Column) -> Column:
        return (
            F.when(F.col("component_id").isin(*dense), salt).otherwise(0)
            if dense
            else F.lit(0)
        )

    def read_salted(parent: Table) -> DataFrame:
        if parent is not COMPONENTS:
            return read_table(parent)
        component_salts = (
            F.explode(F.sequence(F.lit(0), salt_if_skewed(num_salts - 1)))
            if dense
            else F.lit(0)
        )
        components = read_table(parent).withColumn(LANE, component_salts)
        return components.hint("shuffle_hash") if hash_components else components

    def shuffle(rows: DataFrame) -> DataFrame:
        # Spark drops a constant salt from the join keys, and the partitioning must match them.
        return repartition_by_row_count(
            rows, row_count, "component_id", *([LANE] if dense else [])
        )

    salt = F.pmod(
        F.hash(F.spark_partition_id(), time_slice("recorded_at")), F.lit(num_salts)
    )
    salted_df = records.withColumn(LANE, salt_if_skewed(salt))
    validated_df = constraints.add_validation_columns(
        salted_df, RUNNING_HOURS, read_salted, shuffle
    )
    return meters.add_pairing_columns(validated_df, [LANE, "is_valid"]).drop(LANE)


def add_paired_readings(
    store: Store,
    valid_df: DataFrame,
    dense: Sequence[str],
    recompute: bool,
    period_bytes: int,
) -> ChangeCounts:
    """Like `add`, but for the valid records returned by `validate_and_pair`.

    On an initial load, deltas come directly from the existing pairing and are only computed
    separately for the skewed components in `dense`.
    """
    batch = valid_df.where("is_first").withColumn(RUNNING_HOURS.row_id, F.col("seq"))
    if store.exists(RUNNING_HOURS):
        return add(store, batch, batch, recompute, period_bytes)
    rows = meters.compute_initial_deltas(batch)
    if dense:
        is_skewed = F.col("component_id").isin(*dense)
        rows = union_all(
            [
                rows.where(~is_skewed),
                meters.compute_delta_changes(batch.where(is_skewed)),
            ]
        )
    return _write_readings(store, rows, frozenset(), period_bytes)


def add(
    store: Store,
    batch: DataFrame,
    records: DataFrame,
    recompute: bool,
    period_bytes: int = 0,
) -> ChangeCounts:
    """Append the new readings in a batch. `records` are the staged rows it was built from."""
    update_state(store)
    versions = store.open(RUNNING_HOURS), store.open(METER_STATE)
    with read_adjacent_readings(store, records, *versions) as (stored_df, scanned_df):
        component_id_dfs = [df.select("component_id") for df in (records, scanned_df)]
        dense = meters.dense_components(union_all(component_id_dfs))
        changes = meters.compute_delta_changes(
            batch, stored_df, recompute=recompute, dense=dense
        )
        return apply_changes(store, changes, period_bytes)


@contextmanager
def read_adjacent_readings(
    store: Store, records: DataFrame, readings: TableVersion, state: TableVersion
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a superset of the stored readings that match a record's key or are adjacent to one.

    Each meter's latest reading comes from the state table, without a delta or seq, and may appear
    twice. The second DataFrame contains all rows of the scanned partitions.
    """
    state_df = read_candidate_rows(
        store, METER_STATE, records.select("component_id"), state.partitions
    )
    days = meters.get_days_to_scan(records, state_df)
    is_read_once = is_broadcastable(store, readings.partitions)
    with (
        nullcontext(days)
        if is_read_once
        else materialize_temporarily(days, "consulted-days")
    ) as days_to_scan:
        scanned_partitions = partitions.prune_by_keys(
            readings.partitions, RUNNING_HOURS, days_to_scan
        )
        adjacent_df = scanned_df = store.read(
            RUNNING_HOURS, bookkeeping=True, partitions=scanned_partitions
        )
        if not is_broadcastable(store, scanned_partitions):
            with_day_df = scanned_df.withColumn("day", F.to_date("recorded_at"))
            adjacent_df = bloom_semi_join(
                with_day_df, days_to_scan.withColumnRenamed("recorded_at", "day")
            )
        yield union_all([adjacent_df.drop("day"), state_df.drop("days")]), scanned_df


def apply_changes(
    store: Store, changes: DataFrame, period_bytes: int = 0
) -> ChangeCounts:
    """Append readings marked `is_fresh`, and rewrite only the partitions with revised readings."""
    stored_partitions = store.open(RUNNING_HOURS).partitions
    observation = Observation()
    revised_addresses = partitions.partition_addresses_agg(
        RUNNING_HOURS, stored_partitions, where=~F.col("is_fresh")
    ).alias("revised")
    observed_df = changes.observe(
        observation, F.count("*").alias("rows"), revised_addresses
    )
    with materialize_temporarily(observed_df, "reading-changes") as changed:
        if not observation.get["rows"]:
            return ChangeCounts()
        affected_partitions = partitions.filter_by_addresses(
            stored_partitions, observation.get["revised"]
        )
        existing_df = store.read(
            RUNNING_HOURS, bookkeeping=True, partitions=affected_partitions
        )
        revisions = changed.where("NOT is_fresh")
        if is_broadcastable(store, affected_partitions):
            unchanged = merge.get_new_rows(revisions, existing_df, RUNNING_HOURS)
        else:
            unchanged = merge.exclude_changed_keys(
                existing_df, revisions, RUNNING_HOURS
            )
        return _write_readings(
            store,
            union_all([changed, unchanged]),
            affected_partitions,
            period_bytes,
            changed,
        )


def correct_stale_deltas(store: Store) -> ChangeCounts:
    """Recompute every stored meter delta made stale by late-arriving readings."""
    stored_df = store.read(RUNNING_HOURS, bookkeeping=True)
    renamed_df = stored_df.withColumnRenamed("delta_hours", "stored_delta")
    revised_df = (
        meters.add_deltas(renamed_df, dense=meters.dense_components(stored_df))
        .where("delta_hours IS DISTINCT FROM stored_delta")
        .withColumn("is_fresh", F.lit(False))
    )
    return apply_changes(store, revised_df)


def is_state_current(state: TableVersion, readings: TableVersion) -> bool:
    """Return whether the meter state was computed from the given version of the readings."""
    return state.note.get(_READINGS_KEY, 0) == readings.number


def update_state(store: Store, new_readings: DataFrame | None = None) -> None:
    """Merge the readings written since the last update into their meters' state.

    Runs after every write of readings, and again before the next one in case that update failed.
    The state is rebuilt in full after any operation that may have deleted readings. Passing all
    readings added since the last update as `new_readings` avoids reading the unchanged rows that
    were rewritten with them.
    """
    state = store.open(METER_STATE)
    readings = store.open(RUNNING_HOURS)
    if is_state_current(state, readings):
        return
    processed_version = state.note.get(_READINGS_KEY, 0)
    if processed_version < readings.note.get(_GROWN_SINCE_KEY, readings.number):
        processed_version = 0
    new_partitions = frozenset(
        partition
        for partition in readings.partitions
        if partition.version > processed_version
    )
    if new_readings is None or not processed_version:
        new_readings = store.read(RUNNING_HOURS, partitions=new_partitions)
    affected_partitions = (
        partitions.prune_by_keys(state.partitions, METER_STATE, new_readings)
        if processed_version
        else None
    )
    previous_state = (
        store.read(METER_STATE, partitions=affected_partitions)
        if affected_partitions
        else None
    )
    # A meter's state row is roughly the size of one reading.
    max_day_bytes = max(
        map(
            partitions.total_bytes, partitions.group_by_period(new_partitions).values()
        ),
        default=0,
    )
    store.write(
        METER_STATE,
        meters.summarize(new_readings, previous_state),
        replaces=affected_partitions,
        period_bytes=0 if state.partitions else max_day_bytes,
        note={_READINGS_KEY: readings.number},
    )


def drop_meters_from_state(
    store: Store, before: TableVersion, apply_deletes: Callable[[DataFrame], DataFrame]
) -> None:
    """Update the state after a single write deleted entire meters from readings version `before`.

    Other meters are unaffected, so no readings are scanned unless the state was already stale.
    """
    readings = store.open(RUNNING_HOURS)
    if readings.number != before.number and is_state_current(
        store.open(METER_STATE), before
    ):
        remaining_state = apply_deletes(store.read(METER_STATE))
        store.write(METER_STATE, remaining_state, note={_READINGS_KEY: readings.number})
    else:
        update_state(store)


def _write_readings(
    store: Store,
    rows: DataFrame,
    replaces: Partitions,
    period_bytes: int,
    changed: DataFrame | None = None,
) -> ChangeCounts:
    before = store.open(RUNNING_HOURS)
    commit_metadata = {
        _GROWN_SINCE_KEY: before.note.get(_GROWN_SINCE_KEY, before.number)
    }
    counts = write_changes(
        store,
        RUNNING_HOURS,
        rows,
        _COUNT_CONDITIONS,
        replaces=replaces,
        period_bytes=period_bytes,
        note=commit_metadata,
    )
    if counts.oversized_deltas:
        log.warning("%d meter deltas are too large to store", counts.oversized_deltas)
    update_state(
        store, changed if is_state_current(store.open(METER_STATE), before) else None
    )
    return counts
