"""Reprocess quarantined records whose parent vessel, component or crew member now exists."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keelwatch.concurrency import map_parallel
from keelwatch.operators import constraints, merge
from keelwatch.operators.frames import union_all
from keelwatch.operators.lookup import join_dimension
from keelwatch.plans import movements, quarantine
from keelwatch.plans.writes import merge_into
from keelwatch.schema.tables import DEPENDENCY_LEVELS, Table
from keelwatch.settings import Settings
from keelwatch.sources.scratch import materialize
from keelwatch.sources.store import Store


def retry_quarantined(store: Store, settings: Settings) -> DataFrame:
    """Revalidate all quarantined records, merge those that now pass, and republish the KPIs.

    Tables are processed in dependency order, so releasing a component or crew member unblocks its
    child records. A record keeps the status from its fetch date and its original merge order, so
    it never overwrites newer data. Records that still fail stay in quarantine with updated
    reasons. The rest are removed only after the merge, so an interrupted retry is safe to rerun.

    Returns each record's `entity`, `seq`, `record_id` and `outcome`: `held` if still quarantined,
    `applied` if the stored row now takes any column from it, or `superseded` otherwise.
    """
    outcomes = {}
    for level in DEPENDENCY_LEVELS[1:]:
        outcomes |= map_parallel(
            store.spark, partial(_retry_table, store, settings), level
        )
    movements.refresh_snapshot(store, settings)
    return union_all(outcomes.values())


def _retry_table(store: Store, settings: Settings, table: Table) -> DataFrame:
    observation = Observation()
    validated_df = constraints.add_validation_columns(
        quarantine.parse_quarantined_records(store, table), table, store.read
    )
    staged_df = materialize(
        validated_df.observe(
            observation,
            F.expr("count_if(is_valid AND position IS NULL) AS from_feed"),
            F.expr("count_if(is_valid AND position IS NOT NULL) AS from_responses"),
            F.expr("count_if(reasons IS DISTINCT FROM logged_reasons) AS changed"),
        ),
        "retried",
    )
    valid_df = constraints.get_valid_records(staged_df, table)
    records_by_source = {
        "from_feed": valid_df.where("position IS NULL").drop(*merge.RESPONSE_COLUMNS),
        "from_responses": valid_df.where("position IS NOT NULL"),
    }
    for source, records_df in records_by_source.items():
        if observation.get[source]:
            merge_into(
                store,
                table,
                records_df,
                merge.build_replay_precedence(settings.midnight()),
            )
    if observation.get["changed"]:
        store.write(
            quarantine.QUARANTINE_TABLES[table.name], constraints.rejected(staged_df)
        )

    invalid_df = staged_df.where("NOT is_valid").withColumn("outcome", F.lit("held"))
    output_columns = [
        F.lit(table.name).alias("entity"),
        "seq",
        F.col(table.key[0]).alias("record_id"),
    ]
    return union_all(
        df.select(*output_columns, "outcome")
        for df in (invalid_df, _add_merge_outcome(valid_df, store, table))
    )


def _add_merge_outcome(valid_df: DataFrame, store: Store, table: Table) -> DataFrame:
    """Add `outcome`: `applied` if the record is the stored row's first or latest source record."""
    first_lineage_expr = (
        "struct(first_seq AS seq, first_fetched_at AS fetched_at)"
        if table.kept
        else "NULL"
    )
    lineage_expr = f"array(struct(seq, fetched_at), {first_lineage_expr})"
    stored_df = store.read(table, bookkeeping=True).selectExpr(
        *table.key, f"{lineage_expr} AS givers"
    )
    is_applied = F.array_contains("givers", F.struct("seq", "fetched_at"))
    outcome = F.when(is_applied, "applied").otherwise("superseded")
    return join_dimension(valid_df, stored_df, table.key).withColumn("outcome", outcome)
