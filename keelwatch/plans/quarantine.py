"""Quarantine tables for rejected records and response bodies, with their rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keelwatch.operators import merge
from keelwatch.operators.frames import union_all
from keelwatch.schema.feeds import RESPONSES_NAME
from keelwatch.schema.tables import ENTITIES, LINEAGE, UPSERT_LINEAGE, Table
from keelwatch.sources.landing import TIMESTAMP_OPTIONS
from keelwatch.sources.store import Store

_QUARANTINE_SCHEMA = {**LINEAGE, "reasons": "array<string>", "record": "string"}

QUARANTINE_TABLES = {
    source: Table(
        f"quarantine/{source}",
        _QUARANTINE_SCHEMA,
        key=(*LINEAGE, "record"),
        bookkeeping={},
    )
    for source in (*[table.name for table in ENTITIES], RESPONSES_NAME)
}


def write_quarantine(store: Store, source: str, rejected_df: DataFrame) -> int:
    """Append rejected rows to the quarantine table for `source` and return their distinct count.

    The rows must have `seq`, `fetched_at` and `reasons`. All other columns are serialised to JSON.
    Rows that are already quarantined are counted but not written again.
    """
    quarantine_table = QUARANTINE_TABLES[source]
    observation = Observation()
    overlap_df = store.read(quarantine_table).where(
        F.col("seq") >= rejected_df.select(F.min("seq")).scalar()
    )
    existing_keys = overlap_df.select(
        *quarantine_table.key, F.lit(True).alias("logged")
    )
    record_columns = [
        name for name in rejected_df.columns if name not in (*LINEAGE, "reasons")
    ]
    new_entries = (
        rejected_df.withColumn(
            "record", F.to_json(F.struct(*record_columns), TIMESTAMP_OPTIONS)
        )
        .select(*_QUARANTINE_SCHEMA)
        .distinct()
        .join(existing_keys, list(quarantine_table.key), "left")
        .observe(
            observation, F.count("*").alias("rows"), F.count("logged").alias("logged")
        )
        .where("logged IS NULL")
    )
    store.write(
        quarantine_table,
        new_entries,
        replaces=(),
        worth_keeping=lambda _: observation.get["rows"] > observation.get["logged"],
    )
    return observation.get["rows"]


def read_quarantine(store: Store, source: str) -> DataFrame:
    """Read the quarantined rows for `source`. Each appears once, even if its batch was replayed."""
    return store.read(QUARANTINE_TABLES[source])


def parse_quarantined_records(store: Store, table: Table) -> DataFrame:
    """Parse an entity's quarantined records to their validation-time schema (numbers as doubles).

    Each row includes its JSON as `record` and its `logged_reasons`. Records that came from a
    response also have a `page_no` and a `position`.
    """
    metadata_fields = {
        n: t
        for n, t in table.bookkeeping.items()
        if n not in (*UPSERT_LINEAGE, table.row_id)
    }
    fields = {**table.columns, **metadata_fields}
    schema = [
        *[
            f"{n} {'double' if t.startswith(('int', 'decimal')) else t}"
            for n, t in fields.items()
        ],
        *[f"{name} int" for name in merge.RESPONSE_COLUMNS],
    ]
    record = F.from_json("record", ", ".join(schema))
    entries = read_quarantine(store, table.name).withColumnRenamed(
        "reasons", "logged_reasons"
    )
    return entries.select("*", F.inline(F.array(record)))


def summarize_quarantine(store: Store) -> DataFrame:
    """Per entity and reason: how many records were rejected, and in which runs first and last."""
    reasons = union_all(
        read_quarantine(store, table.name).select(
            F.lit(table.name).alias("entity"),
            F.explode("reasons").alias("reason"),
            "fetched_at",
        )
        for table in ENTITIES
    )
    return reasons.groupBy("entity", "reason").agg(
        F.count("*").alias("records"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
