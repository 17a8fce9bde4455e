"""Merge accepted records into a stored table in a single atomic write.

A merge reads only the partitions that its keys hash to, so its cost scales with the batch. For a
sparse batch spread over many partitions, the changes are computed first and only buckets with
updated rows are rewritten. New keys are appended to their bucket in a separate file, and records
that are already stored are not written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keelwatch.operators import merge
from keelwatch.operators.bloom import bloom_semi_join
from keelwatch.operators.frames import union_all
from keelwatch.operators.merge import MergePrecedence
from keelwatch.plans import readings
from keelwatch.plans.changes import ChangeCounts, write_changes
from keelwatch.schema.tables import RUNNING_HOURS, Table
from keelwatch.sources.partitions import (
    Partitions,
    partition_addresses_agg,
    filter_by_addresses,
    prune_by_keys,
    find_compaction_candidates,
    total_bytes,
)
from keelwatch.sources.pruning import read_candidate_rows
from keelwatch.sources.scratch import materialize_temporarily
from keelwatch.sources.store import Store

# A batch spanning several partitions is sparse if it is below this fraction of their total size.
_MAX_CHANGED_KEY_RATIO = 0.25
# A bucket with this many partitions is compacted into one when it receives a new key.
_MAX_PARTS = 4

_APPEND_COUNT_CONDITIONS = {"inserted": "true", "changed": "true"}
_UPSERT_COUNT_CONDITIONS = {
    "inserted": "outcome = 'inserted'",
    "updated": "outcome = 'updated'",
    "changed": "must_write",
}


def merge_into(
    store: Store,
    table: Table,
    accepted_df: DataFrame,
    precedence: MergePrecedence = merge.LATEST_FETCH_WINS,
    *,
    by_run: bool = False,
    recompute_deltas: bool = False,
    period_bytes: int = 0,
) -> ChangeCounts:
    """Upsert or append conformed records, depending on the table. A no-op creates no new version.

    `accepted_df` is read more than once, so it should be materialized. See
    `merge.deduplicate_batch` for `by_run`, `meters.compute_delta_changes` for `recompute_deltas`,
    and `Store.write` for `period_bytes`.
    """
    batch_df = merge.deduplicate_batch(
        accepted_df, table, by_run=by_run, whole_rows=True
    )
    if table is RUNNING_HOURS:
        return readings.add(
            store, batch_df, accepted_df, recompute_deltas, period_bytes
        )
    if table.append_only:
        return append_new_rows(store, table, batch_df, accepted_df, period_bytes)

    affected_partitions = prune_by_keys(
        store.open(table).partitions, table, accepted_df
    )
    output_df = batch_df
    count_conditions = _APPEND_COUNT_CONDITIONS
    if affected_partitions:
        stored_df = store.read(table, bookkeeping=True, partitions=affected_partitions)
        if len(
            affected_partitions
        ) > 1 and period_bytes < _MAX_CHANGED_KEY_RATIO * total_bytes(
            affected_partitions
        ):
            candidates_df = bloom_semi_join(stored_df, accepted_df.select(*table.key))
            merged_df = merge.upsert(candidates_df, batch_df, table, precedence)
            return _write_sparse_changes(
                store, table, merged_df.where("must_write"), affected_partitions
            )
        output_df = merge.upsert(stored_df, batch_df, table, precedence)
        count_conditions = _UPSERT_COUNT_CONDITIONS
    return write_changes(
        store,
        table,
        output_df,
        count_conditions,
        replaces=affected_partitions,
        period_bytes=period_bytes,
    )


def append_new_rows(
    store: Store,
    table: Table,
    batch_df: DataFrame,
    staged_df: DataFrame,
    period_bytes: int = 0,
) -> ChangeCounts:
    """Append rows with new keys to a time-partitioned table without rewriting existing data.

    Keys are taken from `staged_df`, the staged records that the batch was built from. They
    determine which partitions to check, regardless of age, and a Bloom filter on them excludes
    nearly all other stored keys from the exact comparison.
    """
    if stored_partitions := store.open(table).partitions:
        keys_df = staged_df.select(
            *dict.fromkeys([*table.key, *table.bucket_key, table.period.column])
        )
        batch_df = merge.get_new_rows(
            read_candidate_rows(store, table, keys_df, stored_partitions),
            batch_df,
            table,
        )
    options = {"replaces": (), "period_bytes": period_bytes}
    return write_changes(store, table, batch_df, _APPEND_COUNT_CONDITIONS, **options)


def _write_sparse_changes(
    store: Store, table: Table, df: DataFrame, affected_partitions: Partitions
) -> ChangeCounts:
    """Write a sparse upsert, rewriting only partitions that have updates or need compaction."""
    is_new = F.col("outcome") == "inserted"
    observation = Observation()
    inserted_agg = partition_addresses_agg(
        table, affected_partitions, where=is_new
    ).alias("added")
    updated_agg = partition_addresses_agg(
        table, affected_partitions, where=~is_new
    ).alias("revised")
    with materialize_temporarily(
        df.observe(observation, inserted_agg, updated_agg), f"changed-{table.name}"
    ) as changed_df:
        if not any(observation.get.values()):
            return ChangeCounts()
        partitions_to_compact = find_compaction_candidates(
            filter_by_addresses(affected_partitions, observation.get["added"]),
            _MAX_PARTS,
        )
        partitions_to_rewrite, unchanged_dfs = (
            filter_by_addresses(affected_partitions, observation.get["revised"])
            | partitions_to_compact,
            [],
        )
        if partitions_to_rewrite:
            stored_df = store.read(
                table, bookkeeping=True, partitions=partitions_to_rewrite
            )
            unchanged_dfs = [merge.exclude_changed_keys(stored_df, changed_df, table)]
        options = {
            "replaces": partitions_to_rewrite,
            "period_bytes": total_bytes(store.open(table).partitions),
        }
        output_df = union_all([changed_df, *unchanged_dfs])
        return write_changes(
            store, table, output_df, _UPSERT_COUNT_CONDITIONS, **options
        )
