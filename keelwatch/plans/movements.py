"""Update the KPI snapshot incrementally instead of recomputing it in full.

Every measure is a sum over rows, so a removed partition's contributions are subtracted and an added
partition's are added. Rows that were only rewritten cancel out. Days that fall out of the trailing
windows are subtracted in the same way.

When most of a table has been replaced, as after a nightly load, reading both versions costs more
than a full aggregation. Its measures are then *recomputed*: the previous snapshot, which holds the
sums of the old rows, is subtracted instead of those rows. This is decided per table, based on
partition sizes.

Each snapshot is committed together with the `kpi.SnapshotInputs` it was computed from. Changes are
measured against those inputs rather than against a delivery, so none is lost or double-counted,
regardless of where a job stopped or which job made them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keelwatch.operators.frames import empty_frame, union_all
from keelwatch.plans import kpi
from keelwatch.plans.kpi import SnapshotInputs
from keelwatch.schema import tables
from keelwatch.schema.tables import KPI_MEASURES, KPI_SNAPSHOTS, Table
from keelwatch.settings import Settings
from keelwatch.sources import partitions
from keelwatch.sources.partitions import Partitions, total_bytes
from keelwatch.sources.pruning import read_candidate_rows
from keelwatch.sources.scratch import materialize_temporarily
from keelwatch.sources.store import Store, TableVersion

_SUMMED_COLUMNS = {"listed": "bigint", **KPI_MEASURES}
_CONTRIBUTION_SCHEMA = {
    "vessel_id": "string",
    "old_name": "string",
    "new_name": "string",
    **_SUMMED_COLUMNS,
}
# Per-row contributions that depend on neither the current time nor another table.
_ROW_CONTRIBUTION_EXPRS = {
    tables.VESSELS: [
        "sign AS listed",
        "IF(sign < 0, name, NULL) AS old_name",
        "IF(sign > 0, name, NULL) AS new_name",
    ],
    tables.METER_STATE: ["sign * hours_value AS engine_hours_total"],
    tables.CREW_MEMBERS: ["sign AS crew_onboard"],
    **{
        table: [
            f"IF({condition}, sign, 0) AS {name}"
            for name, condition in conditions.items()
        ]
        for table, conditions in kpi.COUNT_CONDITIONS.items()
    },
}
# Groups of tables that must be recomputed together, and their measures. The first table in a group
# determines whether to recompute. The vessels table is no larger than the snapshot, so recomputing
# it would save nothing.
_RECOMPUTED_MEASURES = {
    (tables.METER_STATE,): ["engine_hours_total"],
    (tables.RUNNING_HOURS,): ["engine_hours_last_7d"],
    (tables.CREW_MEMBERS, tables.REST_VIOLATIONS): kpi.CREW_MEASURES,
    **{
        (table,): list(conditions) for table, conditions in kpi.COUNT_CONDITIONS.items()
    },
}


def refresh_snapshot(store: Store, settings: Settings) -> None:
    """Incrementally update the last published snapshot to match what `kpi.publish` would write.

    Within the same day, only the buckets of changed vessels are rewritten. A new day gets its own
    snapshot. Falls back to a full recompute if there is no previous snapshot, or if a retention job
    has already removed the replaced partitions.
    """
    old = SnapshotInputs.last_published(store)
    new = SnapshotInputs.current(store, settings)
    if old is None or not new.note:
        kpi.publish(store, settings)
        return
    if old.note == new.note:
        return
    days = [inputs.settings.today.isoformat() for inputs in (old, new)]
    base_partitions = partitions.filter_by_periods(
        store.open(KPI_SNAPSHOTS).partitions, days[:1]
    )
    observation = Observation()
    buckets = partitions.partition_addresses_agg(
        KPI_SNAPSHOTS, base_partitions, any_period=True
    ).alias("buckets")
    with materialize_temporarily(
        between(store, old, new, base_partitions).observe(observation, buckets),
        "movements",
    ) as changes:
        is_new_day = days[0] != days[1]
        if not is_new_day and not observation.get["buckets"]:
            store.annotate(KPI_SNAPSHOTS, new.note)
            return
        base_partitions = (
            base_partitions
            if is_new_day
            else partitions.filter_by_addresses(
                base_partitions, observation.get["buckets"]
            )
        )
        store.write(
            KPI_SNAPSHOTS,
            _apply_kpi_changes(
                store.read(KPI_SNAPSHOTS, partitions=base_partitions), changes, settings
            ),
            replaces=days[1:] if is_new_day else base_partitions,
            period_bytes=total_bytes(base_partitions),
            note=new.note,
        )


def between(
    store: Store,
    old: SnapshotInputs,
    new: SnapshotInputs,
    snapshot_partitions: Partitions = frozenset(),
) -> DataFrame:
    """Return one row of differences for each vessel whose KPIs changed between `old` and `new`.

    In addition to the difference in each measure, `listed` is 1 for an added vessel and -1 for a
    removed one. A renamed vessel has different `old_name` and `new_name` values.

    If `snapshot_partitions` holds the partitions of the snapshot for `old`, a table's measures are
    recomputed and compared with that snapshot whenever this reads less data. The result is the same.
    """
    contributions = [empty_frame(store.spark, _CONTRIBUTION_SCHEMA)]
    if recomputed_groups := [
        group
        for group in _RECOMPUTED_MEASURES
        if _is_mostly_replaced(group[0], old, new, snapshot_partitions)
    ]:
        negated_measures = [
            f"-{name} AS {name}"
            for group in recomputed_groups
            for name in _RECOMPUTED_MEASURES[group]
        ]
        snapshot = store.read(KPI_SNAPSHOTS, partitions=snapshot_partitions)
        contributions.append(snapshot.selectExpr("vessel_id", *negated_measures))
        empty_versions = {
            table: TableVersion() for group in recomputed_groups for table in group
        }
        old = replace(old, versions={**old.versions, **empty_versions})
    for table, columns in _ROW_CONTRIBUTION_EXPRS.items():
        if (before := old.counted(table)) != (after := new.counted(table)):
            signed_df = _read_signed_rows(store, table, before - after, after - before)
            contributions.append(signed_df.selectExpr("vessel_id", *columns))
    contributions += [
        *_compute_recent_hours_changes(store, old, new),
        *_violations(store, old, new),
    ]
    name_aggs = [F.max(name).alias(name) for name in ("old_name", "new_name")]
    has_changed = " OR ".join(
        ["old_name IS DISTINCT FROM new_name", *[f"{n} <> 0" for n in _SUMMED_COLUMNS]]
    )
    # Aggregating strings forces a sort-based aggregation, so pre-aggregate the rows without names.
    with_names = [df for df in contributions if "new_name" in df.columns]
    without_names = [df for df in contributions if "new_name" not in df.columns]
    numeric_df = union_all(
        [empty_frame(store.spark, _CONTRIBUTION_SCHEMA), *without_names]
    )
    sums = numeric_df.groupBy("vessel_id").agg(
        *[F.sum(name).alias(name) for name in _SUMMED_COLUMNS]
    )
    return (
        union_all([*with_names, sums])
        .where("vessel_id IS NOT NULL")
        .groupBy("vessel_id")
        .agg(
            *name_aggs,
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in _SUMMED_COLUMNS
            ],
        )
        .where(has_changed)
    )


def compute_measure_changes(
    store: Store, old: SnapshotInputs, new: SnapshotInputs
) -> DataFrame:
    """Return the non-zero changes from `between`, unpivoted to `vessel_id`, `measure`, `change`."""
    decimal_measures = [
        F.col(name).cast("decimal(20,2)").alias(name) for name in KPI_MEASURES
    ]
    changes = between(store, old, new).select("vessel_id", *decimal_measures)
    return changes.unpivot("vessel_id", None, "measure", "change").where(
        F.col("change") != 0
    )


def _is_mostly_replaced(
    table: Table,
    old: SnapshotInputs,
    new: SnapshotInputs,
    snapshot_partitions: Partitions,
) -> bool:
    """Return whether the removed partitions are larger than the retained ones plus the snapshot."""
    before = old.counted(table)
    after = new.counted(table)
    return bool(snapshot_partitions) and total_bytes(before - after) > total_bytes(
        before & after
    ) + total_bytes(snapshot_partitions)


def _read_signed_rows(
    store: Store, table: Table, removed: Partitions, added: Partitions
) -> DataFrame:
    """Read the `removed` partitions with a `sign` of -1 and the `added` ones with a `sign` of 1."""
    return union_all(
        store.read(table, partitions=partition_set).withColumn("sign", F.lit(sign))
        for partition_set, sign in ((removed, -1), (added, 1))
        if partition_set
    )


def _compute_recent_hours_changes(
    store: Store, old: SnapshotInputs, new: SnapshotInputs
) -> Iterator[DataFrame]:
    table = tables.RUNNING_HOURS
    before = old.counted(table)
    after = new.counted(table)
    window_starts = [inputs.settings.recent_since for inputs in (old, new)]
    # The window starts partway through a day, so that day's contribution changes when it slides.
    boundary_days = (
        [window_start.date().isoformat() for window_start in window_starts]
        if window_starts[0] != window_starts[1]
        else []
    )
    unchanged = (before & after) - partitions.filter_by_periods(before, boundary_days)
    if (before | after) != unchanged:
        window_start = F.when(F.col("sign") < 0, window_starts[0]).otherwise(
            window_starts[1]
        )
        signed_df = _read_signed_rows(
            store, table, before - unchanged, after - unchanged
        )
        recent_df = signed_df.where(F.col("recorded_at") >= window_start)
        yield recent_df.selectExpr(
            "vessel_id", "sign * delta_hours AS engine_hours_last_7d"
        )


def _violations(
    store: Store, old: SnapshotInputs, new: SnapshotInputs
) -> Iterator[DataFrame]:
    """Yield the changes to each vessel's rest violation count.

    Changed violations are attributed to the crew member's new vessel. Existing violations are
    reattributed when the crew member changes vessel.
    """
    join_key = "crew_member_id"
    join_specs = [
        (tables.REST_VIOLATIONS, [join_key], tables.CREW_MEMBERS, new),
        (tables.CREW_MEMBERS, [join_key, "vessel_id"], tables.REST_VIOLATIONS, old),
    ]
    for table, columns, other_table, inputs in join_specs:
        before = old.counted(table)
        after = new.counted(table)
        other_partitions = inputs.counted(other_table)
        if before == after or not other_partitions:
            continue
        signed_df = _read_signed_rows(store, table, before - after, after - before)
        net_changes = (
            signed_df.groupBy(columns)
            .agg(F.sum("sign").alias("sign"))
            .where("sign <> 0")
        )
        if before:
            other_df = read_candidate_rows(
                store, other_table, net_changes.select(join_key), other_partitions
            )
        else:
            other_df = store.read(other_table, partitions=other_partitions)
        yield net_changes.join(other_df, join_key).selectExpr(
            "vessel_id", "sign AS rest_violations_30d"
        )


def _apply_kpi_changes(
    snapshot: DataFrame, changes: DataFrame, settings: Settings
) -> DataFrame:
    return (
        snapshot.alias("was")
        .join(changes.alias("moved"), "vessel_id", "full")
        .where("IF(kpi_date IS NULL, 0, 1) + coalesce(listed, 0) > 0")
        .selectExpr(
            "vessel_id",
            "IF(old_name IS DISTINCT FROM new_name, new_name, vessel_name) AS vessel_name",
            f"DATE '{settings.today}' AS kpi_date",
            *[
                f"coalesce(was.{n}, 0) + coalesce(moved.{n}, 0) AS {n}"
                for n in KPI_MEASURES
            ],
        )
    )
