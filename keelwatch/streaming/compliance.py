"""Running counts, per vessel and day, of crew who reported rest hours and crew below the minimum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.plans.extract import rest_records
from keelwatch.schema import feeds
from keelwatch.schema.tables import PeriodPartitioning, Table
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.partitions import period_expr, collect_periods
from keelwatch.sources.pruning import read_candidate_rows
from keelwatch.sources.scratch import materialize_temporarily
from keelwatch.sources.store import Store
from keelwatch.streaming.deliveries import StreamJob

DAILY_COMPLIANCE = Table(
    "daily_rest_compliance",
    columns={
        "vessel_id": "string",
        "period_date": "date",
        "members_reported": "bigint",
        "members_short": "bigint",
        "least_rest": "double",
    },
    key=("vessel_id", "period_date"),
    bookkeeping={},
    period=PeriodPartitioning("period_date"),
)
# Minimum rest hours reported so far for each crew member and day.
MEMBER_DAYS = Table(
    "stream_state/member_days",
    columns={
        "vessel_id": "string",
        "period_date": "date",
        "crew_member_id": "string",
        "rest_hours_actual": "double",
    },
    key=("vessel_id", "period_date", "crew_member_id"),
    bookkeeping={},
    period=PeriodPartitioning("period_date"),
)


def rest_compliance(store: Store, settings: Settings) -> StreamJob:
    """Build a job that updates `DAILY_COMPLIANCE`, recomputing only the days a batch changes."""

    def process_batch(batch: Landing) -> None:
        with materialize_temporarily(
            _min_rest_per_member(rest_records(batch)), "member-days"
        ) as reported:
            state = read_candidate_rows(
                store, MEMBER_DAYS, reported.select(*MEMBER_DAYS.key)
            )
            state = state.withColumnRenamed("rest_hours_actual", "known_least")
            updates = reported.join(state, list(MEMBER_DAYS.key), "left").where(
                "known_least IS NULL OR rest_hours_actual < known_least"
            )
            if days := collect_periods(updates, MEMBER_DAYS):
                _recompute_compliance(
                    store,
                    reported.where(period_expr(MEMBER_DAYS).isin(days)),
                    days,
                    settings,
                )

    return StreamJob([feeds.REST_HOURS], process_batch)


def daily_compliance(records: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate per vessel and day: members reporting, members with any shortfall, minimum rest."""
    rest_hours = F.col("rest_hours_actual")
    return (
        _min_rest_per_member(records)
        .groupBy(*DAILY_COMPLIANCE.key)
        .agg(
            F.count("*").alias("members_reported"),
            F.count_if(rest_hours < settings.rest_hours_required).alias(
                "members_short"
            ),
            F.min(rest_hours).alias("least_rest"),
        )
    )


def _recompute_compliance(
    store: Store, reported: DataFrame, days: list[str], settings: Settings
) -> None:
    member_days = _min_rest_per_member(
        store.read(MEMBER_DAYS, periods=days).unionByName(reported)
    )
    # Write the counts before the state, so a retry after a failure in between still sees the changes.
    store.write(
        DAILY_COMPLIANCE, daily_compliance(member_days, settings), replaces=days
    )
    store.write(MEMBER_DAYS, member_days, replaces=days)


def _min_rest_per_member(records: DataFrame) -> DataFrame:
    min_rest = F.min("rest_hours_actual").alias("rest_hours_actual")
    return records.groupBy(*MEMBER_DAYS.key).agg(min_rest)
