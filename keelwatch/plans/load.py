"""Load pipeline: extract, normalise, validate and merge entities, then publish the KPI snapshot."""

from __future__ import annotations

import logging
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from threading import Event

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keelwatch.concurrency import map_parallel, run_parallel
from keelwatch.operators import constraints, meters
from keelwatch.operators.constraints import TableReader
from keelwatch.operators.frames import union_all
from keelwatch.operators.merge import LATEST_FETCH_WINS, MergePrecedence
from keelwatch.plans import kpi, movements, readings
from keelwatch.plans.audit import EntityAudit, LoadAudit, LoadFailed
from keelwatch.plans.changes import ChangeCounts
from keelwatch.plans.extract import FEED_BY_TABLE, Mode
from keelwatch.plans.invariants import violates_invariant
from keelwatch.plans.normalize import transformed
from keelwatch.plans.quarantine import write_quarantine
from keelwatch.plans.writes import merge_into
from keelwatch.schema.tables import (
    COMPONENTS,
    ENTITIES,
    RUNNING_HOURS,
    Table,
    get_entity,
)
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.partitions import total_bytes
from keelwatch.sources.pruning import is_broadcastable, with_own_parents
from keelwatch.sources.scratch import materialize_temporarily
from keelwatch.sources.store import Store

log = logging.getLogger(__name__)

# Approximate size of a stored row, used to size a table's buckets before it is written.
_ROW_BYTES = 32


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    Attributes:
        mode: The extraction window for dated feeds.
        entities: The names of the entities to load. An unknown name raises `ValueError`.
        dry_run: Extract, transform and count records without writing or publishing.
        strict: Fail an entity, leaving its table unchanged, if any of its records is rejected.
        precedence: The rule for when a record overwrites the stored row with the same key.
        recompute_deltas: Also recompute stored meter deltas made stale by late-arriving readings.
        small_batch: Expect the records to reference few parent rows and look up only those,
            unless the feed turns out to be as large as the parent tables.
        count_records: Count raw, transformed and invariant-violating records. Requires a shuffle.
        publish: Publish the KPI snapshot afterwards. A delta load refreshes the last snapshot
            incrementally; the other modes recompute it from all tables.
    """

    mode: Mode = Mode.FULL
    entities: tuple[str, ...] = tuple(table.name for table in ENTITIES)
    dry_run: bool = False
    strict: bool = False
    precedence: MergePrecedence = LATEST_FETCH_WINS
    recompute_deltas: bool = False
    small_batch: bool = False
    count_records: bool = True
    publish: bool = True

    def __post_init__(self) -> None:
        for name in self.entities:
            get_entity(name)


def run_load(
    landing: Landing,
    store: Store,
    settings: Settings,
    options: LoadOptions = LoadOptions(),
) -> LoadAudit:
    """Load the landed records into the store and return the audit.

    Entities load concurrently, each as soon as its parents finish. A failed entity leaves its table
    unchanged and does not block the others or the KPI refresh; `LoadFailed` is raised at the end of
    the run. The load is idempotent, so rerun it to recover.
    """
    done_events = {
        table: Event() for table in ENTITIES if table.name in options.entities
    }

    def try_load_entity(table: Table) -> EntityAudit:
        try:
            records = transformed(landing, table, settings, options.mode)
            raw = landing.read(FEED_BY_TABLE[table])
            if options.dry_run:
                return EntityAudit(table.name, **_count_records(raw, records, table))
            for foreign_key in table.foreign_keys:
                if foreign_key.parent in done_events:
                    done_events[foreign_key.parent].wait()
            return load_records(records, table, store, options, raw)
        except Exception as error:
            log.exception("loading %s failed", table.name)
            return EntityAudit(table.name, error=_format_error(error))
        finally:
            done_events[table].set()

    entity_audits = tuple(
        map_parallel(landing.spark, try_load_entity, done_events).values()
    )
    should_publish = options.publish and not options.dry_run
    audit = LoadAudit(
        entity_audits,
        (
            _try_publish_snapshot(store, settings, options.mode)
            if should_publish
            else None
        ),
    )
    if audit.errors:
        raise LoadFailed(audit)
    return audit


def load_records(
    records: DataFrame,
    table: Table,
    store: Store,
    options: LoadOptions = LoadOptions(),
    raw: DataFrame | None = None,
) -> EntityAudit:
    """Validate an entity's transformed records, quarantine the invalid ones and merge the rest.

    `raw` is the source feed of the records, used for audit counts and to detect dense meters.
    """
    unpruned_context = nullcontext((records, store.read))
    should_prune = options.small_batch and _is_parent_scan_costlier(store, table, raw)
    parent_context = (
        with_own_parents(store, table, records) if should_prune else unpruned_context
    )
    with parent_context as (records, read_parent):
        audit = _validate_and_merge(records, read_parent, table, store, options, raw)
    log.info("%s", audit)
    return audit


def _is_parent_scan_costlier(store: Store, table: Table, raw: DataFrame | None) -> bool:
    """Return whether fully scanning the parents may cost more than an extra pass over the feed."""
    parent_partitions = [
        store.open(foreign_key.parent).partitions for foreign_key in table.foreign_keys
    ]
    scan_bytes = sum(
        total_bytes(parts)
        for parts in parent_partitions
        if not is_broadcastable(store, parts)
    )
    return scan_bytes > 0 and (raw is None or raw.count() * _ROW_BYTES < scan_bytes)


def _validate_and_merge(
    records: DataFrame,
    read_parent: TableReader,
    table: Table,
    store: Store,
    options: LoadOptions,
    raw: DataFrame | None,
) -> EntityAudit:
    if is_paired := table is RUNNING_HOURS and raw is not None:
        dense_meters, raw_count = readings.estimate_feed_stats(raw)
        components = store.open(COMPONENTS).partitions
        use_hash_join = (
            not is_broadcastable(store, components)
            and total_bytes(components) <= raw_count * _ROW_BYTES
        )
        validated_df = readings.validate_and_pair(
            records, read_parent, dense_meters, raw_count, use_hash_join
        )
    else:
        validated_df = constraints.add_validation_columns(records, table, read_parent)
    observation = Observation()
    count_exprs = F.expr("count_if(is_valid) AS valid"), F.expr(
        "count_if(NOT is_valid) AS invalid"
    )
    with materialize_temporarily(
        validated_df.observe(observation, *count_exprs, period_bytes(table)), table.name
    ) as staged_df:

        def merge_valid() -> ChangeCounts:
            if not observation.get["valid"]:
                return ChangeCounts()
            valid_df = constraints.get_valid_records(staged_df, table)
            period_bytes = observation.get["period_bytes"]
            if is_paired:
                return readings.add_paired_readings(
                    store,
                    valid_df,
                    dense_meters,
                    options.recompute_deltas,
                    period_bytes,
                )
            merge_options = {
                "recompute_deltas": options.recompute_deltas,
                "period_bytes": period_bytes,
            }
            return merge_into(
                store, table, valid_df, options.precedence, **merge_options
            )

        def quarantine_invalid() -> int:
            if not observation.get["invalid"]:
                return 0
            rejected_df = constraints.rejected(staged_df).drop(*meters.PAIRING_COLUMNS)
            return write_quarantine(store, table.name, rejected_df)

        def compute_counts() -> dict[str, int]:
            if raw is None or not options.count_records:
                return {}
            return _count_records(raw, staged_df, table)

        if options.strict and observation.get["invalid"]:
            raise constraints.RecordsRejected(
                f"{quarantine_invalid()} records were rejected"
            )
        changes, rejected_count, counts = run_parallel(
            store.spark, merge_valid, quarantine_invalid, compute_counts
        )
    return EntityAudit(table.name, rejected=rejected_count, **counts, **asdict(changes))


def period_bytes(table: Table) -> Column:
    """Return an aggregate expression that estimates the records' stored size in bytes per day."""

    def estimate_cardinality(value: Column) -> Column:
        return F.greatest(F.approx_count_distinct(value, rsd=0.15), F.lit(1))

    num_days = (
        estimate_cardinality(F.to_date(table.period.column)) if table.period else 1
    )
    return F.ceil(
        estimate_cardinality(F.xxhash64(*table.key)) * _ROW_BYTES / num_days
    ).alias("period_bytes")


def _count_records(raw: DataFrame, records: DataFrame, table: Table) -> dict[str, int]:
    """Count distinct `seq` values using bitmaps, packing up to 64 records into each shuffled row."""
    violation_flags = records.select("seq", violates_invariant(table).alias("offends"))
    conditions = {
        "raw_records": "true",
        "transformed": "offends IS NOT NULL",
        "offending": "offends",
    }
    bitmask = "shiftleft(1L, CAST(seq & 63 AS INT))"
    return (
        union_all([raw.select("seq"), violation_flags])
        .groupBy(F.shiftright("seq", 6))
        .agg(
            *[
                F.expr(f"bit_or(IF({condition}, {bitmask}, 0)) AS {name}")
                for name, condition in conditions.items()
            ]
        )
        .selectExpr(
            *[f"coalesce(sum(bit_count({name})), 0) AS {name}" for name in conditions]
        )
        .first()
        .asDict()
    )


def _try_publish_snapshot(store: Store, settings: Settings, mode: Mode) -> str | None:
    """Publish the snapshot, returning any error message instead of raising to preserve the audit."""
    publish = movements.refresh_snapshot if mode is Mode.DELTA else kpi.publish
    try:
        publish(store, settings)
    except Exception as error:
        log.exception("publishing the KPI snapshot failed")
        return _format_error(error)
    return None


def _format_error(error: Exception) -> str:
    first_line, _, _ = str(error).partition("\n")
    return f"{type(error).__name__}: {first_line}"
