"""Update the crew table from the crew list and contract lookup feeds, which arrive independently.

Both sides of the join are persisted as state: each listed member, with the dates from their own
record, and every contract response, partitioned by fetch date. When a batch updates either side,
the join is recomputed for the affected members.
"""

from __future__ import annotations

from dataclasses import replace

from keelwatch.concurrency import run_parallel
from keelwatch.operators import constraints
from keelwatch.operators.frames import union_all
from keelwatch.operators.merge import BATCH_WINS, HIGHEST_SEQ_WINS
from keelwatch.plans import writes
from keelwatch.plans.extract import CONTRACT_DATES, CONTRACT_KEY, join_contracts
from keelwatch.plans.normalize import listed
from keelwatch.plans.quarantine import write_quarantine
from keelwatch.schema import feeds
from keelwatch.schema.tables import CREW_MEMBERS, LINEAGE, PeriodPartitioning, Table
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.payloads import presence_column_name
from keelwatch.sources.pruning import read_candidate_rows, with_own_parents
from keelwatch.sources.scratch import materialize_temporarily
from keelwatch.sources.store import Store
from keelwatch.streaming.deliveries import StreamJob

LISTED_CREW = replace(CREW_MEMBERS, name="stream_state/listed_crew")
CONTRACT_RESPONSES = Table(
    "stream_state/contract_answers",
    columns={
        "crew_member_id": "string",
        **{name: "date" for name in CONTRACT_DATES},
        **{presence_column_name(name): "boolean" for name in CONTRACT_DATES},
    },
    key=("seq",),
    append_only=True,
    bookkeeping=LINEAGE,
    period=PeriodPartitioning("fetched_at"),
    hashed=("crew_member_id",),
)


def crew_load(store: Store, settings: Settings) -> StreamJob:
    """Build a job that upserts crew members with their contracts, regardless of arrival order."""

    def process_batch(batch: Landing) -> None:
        records = listed(batch, CREW_MEMBERS, settings)
        with (
            with_own_parents(store, CREW_MEMBERS, records) as (records, read_parent),
            materialize_temporarily(
                constraints.add_validation_columns(records, CREW_MEMBERS, read_parent),
                "crew",
            ) as validated,
            materialize_temporarily(
                batch.fields(feeds.CONTRACTS), "contracts"
            ) as responses,
        ):
            valid_records = constraints.get_valid_records(validated, CREW_MEMBERS)
            run_parallel(
                store.spark,
                lambda: write_quarantine(
                    store, CREW_MEMBERS.name, constraints.rejected(validated)
                ),
                lambda: writes.merge_into(
                    store, LISTED_CREW, valid_records, HIGHEST_SEQ_WINS
                ),
                lambda: writes.merge_into(store, CONTRACT_RESPONSES, responses),
            )

            affected_ids = union_all(
                df.select("crew_member_id") for df in (valid_records, responses)
            )
            members = read_candidate_rows(store, LISTED_CREW, affected_ids).join(
                affected_ids.distinct(), "crew_member_id", "left_semi"
            )
            contracts = read_candidate_rows(
                store, CONTRACT_RESPONSES, members.select(*CONTRACT_KEY)
            )
            writes.merge_into(
                store, CREW_MEMBERS, join_contracts(members, contracts), BATCH_WINS
            )

    return StreamJob([feeds.CREW, feeds.CONTRACTS], process_batch)
