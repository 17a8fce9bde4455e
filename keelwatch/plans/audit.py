"""Audit metrics and errors reported by a load."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, fields

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.operators.frames import labels, union_all
from keelwatch.schema.tables import ENTITIES, Table
from keelwatch.sources.store import TableSource


@dataclass(frozen=True)
class EntityAudit:
    """Load metrics for one entity. Duplicates count once, and counts are None if not collected.

    Attributes:
        entity: The entity name.
        raw_records: Records in the entity's feed, including malformed ones.
        transformed: Records that the run selected and did not skip.
        offending: Transformed records that violate the entity's business invariant.
        rejected: Transformed records that violate a table constraint.
        inserted: New keys.
        updated: Existing keys whose row changed.
        revised_deltas: Stored meter readings whose delta was backfilled or corrected.
        oversized_deltas: Written meter readings whose delta was too large to store.
        error: The error message, if the entity's load failed.
    """

    entity: str
    raw_records: int | None = None
    transformed: int | None = None
    offending: int | None = None
    rejected: int | None = None
    inserted: int | None = None
    updated: int | None = None
    revised_deltas: int | None = None
    oversized_deltas: int | None = None
    error: str | None = None


@dataclass(frozen=True)
class LoadAudit:
    """The results of a run: each entity's load and the subsequent KPI refresh."""

    entities: tuple[EntityAudit, ...]
    publish_error: str | None = None

    @property
    def errors(self) -> dict[str, str]:
        """Error messages, keyed by failed step."""
        error_by_step = {audit.entity: audit.error for audit in self.entities}
        error_by_step["kpi_snapshot"] = self.publish_error
        return {
            step: error for step, error in error_by_step.items() if error is not None
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per entity, adding `submitted` (transformed minus rejected) and `ok`."""
        return create_counts_df(spark, self.entities, EntityAudit).withColumns(
            {
                "submitted": F.col("transformed") - F.col("rejected"),
                "ok": F.isnull("error"),
            }
        )


class LoadFailed(RuntimeError):
    """Raised after a run in which a step failed. The other steps are complete; see `audit`."""

    def __init__(self, audit: LoadAudit) -> None:
        super().__init__(
            "; ".join(f"{step}: {error}" for step, error in audit.errors.items())
        )
        self.audit = audit


def create_counts_df(
    spark: SparkSession, entries: Iterable[object], entry_type: type
) -> DataFrame:
    """Create a small DataFrame from dataclass instances with string or integer fields."""
    schema = pa.schema(
        (field.name, pa.string() if field.type.startswith("str") else pa.int64())
        for field in fields(entry_type)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(map(asdict, entries)), schema)
    )


def count_table_rows(
    source: TableSource, count_col: str, entities: Sequence[Table] = ENTITIES
) -> DataFrame:
    """Return each `entity` with its table's row count as of this call."""
    entity_names = [table.name for table in entities]
    entity_dfs = [
        source.read(table).select(
            F.lit(table.name).alias("entity"), F.lit(1).alias("row")
        )
        for table in entities
    ]
    combined_df = union_all([labels(source.spark, "entity", entity_names), *entity_dfs])
    return combined_df.groupBy("entity").agg(F.count("row").alias(count_col))
