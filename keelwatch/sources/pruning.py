"""Prune reads of a stored table using keys that are only known at run time.

Reads are narrowed at three levels, from coarse to fine: partition pruning by key hash, predicate
pushdown to row groups and pages for small key sets, and a Bloom filter for key sets of any
size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.bloom import bloom_semi_join
from keelwatch.operators.constraints import TableReader
from keelwatch.operators.frames import labels
from keelwatch.schema.tables import Table
from keelwatch.session import MAX_PUSHDOWN_VALUES
from keelwatch.sources.partitions import Partitions, prune_by_keys, total_bytes
from keelwatch.sources.scratch import materialize_temporarily
from keelwatch.sources.store import Store


def read_candidate_rows(
    store: Store, table: Table, keys_df: DataFrame, scope: Partitions | None = None
) -> DataFrame:
    """Read all stored rows that match `keys_df` on its columns, plus some false positives.

    `keys_df` must include the table's bucket key and is scanned up to twice. Follow with an exact
    join to remove the false positives.
    """
    partitions = prune_by_keys(
        store.open(table).partitions if scope is None else scope, table, keys_df
    )
    df = store.read(table, bookkeeping=True, partitions=partitions)
    return df if is_broadcastable(store, partitions) else bloom_semi_join(df, keys_df)


def read_by_bucket_keys(store: Store, table: Table, ids_df: DataFrame) -> DataFrame:
    """Read exactly the stored rows whose bucket key appears in the single-column `ids_df`.

    Small ID sets are pushed down to the scan, which skips non-matching row groups and pages.
    """
    (key_col,) = ids_df.columns
    if (ids := collect_pushdown_values(ids_df)) is None:
        return read_candidate_rows(store, table, ids_df).join(
            ids_df, key_col, "left_semi"
        )
    stored_partitions = store.open(table).partitions if ids else frozenset()
    partitions = prune_by_keys(
        stored_partitions, table, labels(store.spark, key_col, ids)
    )
    return store.read(table, bookkeeping=True, partitions=partitions).where(
        F.col(key_col).isin(ids)
    )


def collect_pushdown_values(ids_df: DataFrame) -> list[str] | None:
    """Collect a single-column DataFrame's distinct values, or None if too many to push down."""
    values = [value for (value,) in ids_df.distinct().take(MAX_PUSHDOWN_VALUES + 1)]
    return values if len(values) <= MAX_PUSHDOWN_VALUES else None


def is_broadcastable(store: Store, partitions: Partitions) -> bool:
    """Return whether Spark would broadcast these partitions, so pre-filtering saves no shuffle."""
    sql_conf = store.spark._jconf
    estimated_bytes = total_bytes(partitions) * sql_conf.fileCompressionFactor()
    return estimated_bytes <= max(sql_conf.autoBroadcastJoinThreshold(), 0)


@contextmanager
def with_own_parents(
    store: Store, table: Table, records_df: DataFrame
) -> Iterator[tuple[DataFrame, TableReader]]:
    """Yield an entity's records and a reader pruned to the parent rows that they may reference.

    Intended for batches that reference few parents. The foreign key values are needed up front, so
    the records are staged first, unless every parent table is small enough to broadcast.
    """
    if all(
        is_broadcastable(store, store.open(fk.parent).partitions)
        for fk in table.foreign_keys
    ):
        yield records_df, store.read
        return
    with materialize_temporarily(records_df, f"unchecked-{table.name}") as staged_df:
        yield staged_df, lambda parent: read_candidate_rows(
            store, parent, staged_df.select(*parent.key)
        )
