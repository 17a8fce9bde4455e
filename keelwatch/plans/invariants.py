"""Business invariants that every transformed record of an entity is expected to satisfy."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.operators.frames import all_of
from keelwatch.schema import tables
from keelwatch.schema.tables import Table

# In addition to these, every enum column must contain one of its allowed values.
_INVARIANTS = {
    tables.VESSELS: "vessel_id <> ''",
    tables.COMPONENTS: "component_id IS NOT NULL AND vessel_id IS NOT NULL",
    tables.RUNNING_HOURS: f"abs(hours_value) <= {sys.float_info.max}",
    tables.REST_VIOLATIONS: "deficit_hours > 0",
    tables.VOYAGES: "duration_days IS NULL OR duration_days >= 0",
}


def violates_invariant(table: Table) -> Column:
    """Flag transformed records that violate an invariant. The load does not reject them for it."""
    enum_checks = [F.col(name).isin(*values) for name, values in table.allowed.items()]
    is_satisfied = all_of([F.expr(_INVARIANTS.get(table, "true")), *enum_checks])
    return ~F.coalesce(is_satisfied, F.lit(False))
