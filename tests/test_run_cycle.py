"""Compare the run cycle and quarantine retry with an in-memory, row-by-row reference model."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from keelwatch import Mode
from keelwatch.concurrency import map_parallel
from keelwatch.operators import constraints
from keelwatch.plans import refresh
from keelwatch.plans.normalize import transformed
from keelwatch.queries import loads
from keelwatch.queries.run import QueryContext
from keelwatch.schema import tables
from keelwatch.schema.tables import (
    ENTITIES,
    KPI_MEASURES,
    REST_VIOLATIONS,
    RUNNING_HOURS,
    VESSELS,
)
from keelwatch.sources.landing import read_responses
from tests.side_by_side import run_concurrently

MEASURE_OF = {
    tables.MAINTENANCE_JOBS: {"open": "jobs_open", "overdue": "jobs_overdue"},
    tables.QHSE_REPORTS: {
        "open": "qhse_open",
        "due_soon": "qhse_open",
        "overdue": "qhse_overdue",
    },
    tables.CERTIFICATES: {
        "valid": "certs_valid",
        "expiring_soon": "certs_expiring_30d",
        "critical": "certs_expiring_7d",
        "expired": "certs_expired",
    },
}


class ReferenceStore:
    """Ordered history of accepted records per key, starting from the nightly run's result."""

    def __init__(self, spark, folder):
        self.run = QueryContext(spark, folder)
        self.landed = read_responses(spark, folder)
        self.history = {table: defaultdict(list) for table in ENTITIES}
        self.rejected, self.deltas = [], {}
        prior_landing = self.run.landing.fetched_before(self.run.settings.midnight())
        self.tonight = self.records(self.run.tonight, Mode.DELTA)
        for records in (self.records(prior_landing, Mode.FULL), self.tonight):
            for table in ENTITIES:
                self.load(table, records[table])

    def records(self, landing, mode, entities=ENTITIES):
        def collect_sorted(table):
            rows = collect_typed_rows(
                transformed(landing, table, self.run.settings, mode), table
            )
            return sorted(rows, key=lambda row: row["seq"])

        return map_parallel(self.run.spark, collect_sorted, entities)

    def responses(self, table):
        rows = collect_typed_rows(
            refresh.parse_entity_records(self.landed, table, self.run.settings), table
        )
        return sorted(
            rows, key=lambda r: (r["fetched_at"], r["page_no"], r["seq"], r["position"])
        )

    def accepts(self, table, row):
        return row["is_valid"] and all(
            (row[foreign_key.column],) in self.history[foreign_key.parent]
            or (foreign_key.optional and row[foreign_key.column] is None)
            for foreign_key in table.foreign_keys
        )

    def load(self, table, rows):
        for row in rows:
            if self.accepts(table, row):
                self.history[table][get_row_key(row, table)].append(row)
            else:
                self.rejected.append((table, row))
        readings = (
            sorted(self.rows(RUNNING_HOURS).items()) if table is RUNNING_HOURS else []
        )
        for (previous_key, previous), (key, current) in zip(readings, readings[1:]):
            delta = current["hours_value"] - previous["hours_value"]
            if previous_key[0] == key[0] and abs(delta) < 10**6:
                self.deltas.setdefault(key, delta)

    def rows(self, table):
        return {
            key: (
                versions[0]
                if table.append_only
                else versions[-1] | {n: versions[0][n] for n in table.kept}
            )
            for key, versions in self.history[table].items()
        }

    def purge(self, extra_vessels):
        for table in ENTITIES:
            source_rows = self.tonight[table] + (
                extra_vessels if table is VESSELS else []
            )
            source_keys = {get_row_key(row, table) for row in source_rows}
            for key, row in self.rows(table).items():
                is_orphan = (
                    not self.accepts(table, row) and table is not tables.CREW_MEMBERS
                )
                if is_orphan or (table in ENTITIES[:3] and key not in source_keys):
                    del self.history[table][key]
                    self.deltas.pop(key, None)

    def kpis(self):
        settings = self.run.settings
        totals = Counter()
        crew = self.rows(tables.CREW_MEMBERS)
        for table, measures in MEASURE_OF.items():
            for row in self.rows(table).values():
                totals[row["vessel_id"], measures.get(row["status"])] += 1
        totals.update((row["vessel_id"], "crew_onboard") for row in crew.values())
        for (_, vessel), row in self.rows(tables.PARTS).items():
            totals[vessel, "parts_below_min"] += row["below_minimum"]
        for member, day in self.rows(REST_VIOLATIONS):
            totals[
                crew[member,]["vessel_id"], "rest_violations_30d"
            ] += day >= settings.day(-30)
        latest_hours = {}
        for key, row in sorted(self.rows(RUNNING_HOURS).items()):
            latest_hours[row["vessel_id"], key[0]] = row["hours_value"]
            if key[1] >= settings.recent_since:
                totals[row["vessel_id"], "engine_hours_last_7d"] += self.deltas.get(
                    key, 0
                )
        for (vessel, _), hours in latest_hours.items():
            totals[vessel, "engine_hours_total"] += hours
        return [
            (
                vessel,
                row["name"],
                settings.today,
                *[totals[vessel, name] for name in KPI_MEASURES],
            )
            for (vessel,), row in self.rows(VESSELS).items()
        ]


def collect_typed_rows(df, table):
    validated_df = constraints.add_validation_columns(df, table)
    return (
        constraints.conform_to_schema(validated_df, table)
        .distinct()
        .toArrow()
        .to_pylist()
    )


def get_row_key(row, table):
    return tuple(row[name] for name in table.key)


def scheduled_run_cycle(store):
    snapshots = {"night": store.kpis()}
    store.load(tables.CERTIFICATES, store.responses(tables.CERTIFICATES))
    snapshots["morning"] = store.kpis()
    for table in (VESSELS, RUNNING_HOURS):
        store.load(table, store.responses(table))
    snapshots["single"] = store.kpis()
    store.purge(store.responses(VESSELS))
    snapshots["purge"] = store.kpis()
    series = store.records(
        store.run.landing, Mode.CATCH_UP, (RUNNING_HOURS, REST_VIOLATIONS)
    )
    for table, rows in series.items():
        store.load(table, rows)
    snapshots["weekly"] = store.kpis()
    return [(stage, *row) for stage, rows in snapshots.items() for row in rows]


def retry_quarantine(store):
    store.load(VESSELS, store.responses(VESSELS))
    quarantined = sorted(
        store.rejected, key=lambda entry: (ENTITIES.index(entry[0]), entry[1]["seq"])
    )
    for table, row in quarantined:
        if store.accepts(table, row):
            store.history[table][get_row_key(row, table)].append(row)

    def get_outcome(table, row):
        if not store.accepts(table, row):
            return "held"
        versions = store.history[table][get_row_key(row, table)]
        midnight = store.run.settings.midnight()
        ordered = sorted(
            versions, key=lambda r: (r["fetched_at"] >= midnight, r["seq"])
        )
        applied_rows = (
            versions[:1]
            if table.append_only
            else [ordered[-1], ordered[0 if table.kept else -1]]
        )
        return "applied" if row in applied_rows else "superseded"

    return [
        (table.name, row["seq"], row[table.key[0]], get_outcome(table, row))
        for table, row in quarantined
    ]


REFERENCE_IMPLEMENTATIONS = {
    "scheduled_run_cycle": scheduled_run_cycle,
    "retry_quarantine": retry_quarantine,
}


@pytest.fixture(scope="module")
def results(request, spark, messy_folder, sample_folder):
    def run_case(name, data):
        folder = {"messy": messy_folder, "sample": sample_folder}[data]
        actual = getattr(loads, name)(spark, folder).toArrow().to_pylist()
        return [tuple(row.values()) for row in actual], REFERENCE_IMPLEMENTATIONS[name](
            ReferenceStore(spark, folder)
        )

    yield from run_concurrently(request, run_case)


@pytest.mark.parametrize("data", ["messy", "sample"])
@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_runs_match_reference_implementation(results, name, data):
    actual, expected = results[name, data].result()
    assert Counter(actual) == Counter(expected)
