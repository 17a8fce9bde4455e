"""Single-entity refreshes from raw API responses, such as the morning certificate run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.operators import constraints
from keelwatch.operators.merge import BATCH_WINS, LATEST_FETCH_WINS, MergePrecedence
from keelwatch.plans import movements
from keelwatch.plans.extract import FEED_BY_TABLE
from keelwatch.plans.load import LoadOptions, load_records
from keelwatch.plans.normalize import normalize
from keelwatch.plans.quarantine import write_quarantine
from keelwatch.schema.feeds import RESPONSES_NAME
from keelwatch.schema.tables import (
    CERTIFICATES,
    CREW_MEMBERS,
    ENTITIES,
    MAINTENANCE_JOBS,
    VESSELS,
    Table,
)
from keelwatch.settings import Settings
from keelwatch.sources import responses
from keelwatch.sources.payloads import read_fields
from keelwatch.sources.scratch import materialize
from keelwatch.sources.store import Store

# Crew and jobs cannot be loaded from responses alone: crew need contracts, and jobs their feed.
REFRESHABLE_TABLES = tuple(
    table for table in ENTITIES if table not in (CREW_MEMBERS, MAINTENANCE_JOBS)
)


def stage_responses(responses_df: DataFrame, store: Store) -> DataFrame:
    """Parse and materialize raw responses, quarantining bodies that are not valid JSON."""
    parsed_df = materialize(responses.parse_bodies(responses_df), "responses")
    invalid_df = parsed_df.where("NOT is_json").drop("is_json", "is_list", "records")
    write_quarantine(
        store,
        RESPONSES_NAME,
        invalid_df.withColumn("reasons", F.lit(["body:invalid_json"])),
    )
    return parsed_df


def parse_entity_records(
    responses_df: DataFrame, table: Table, settings: Settings
) -> DataFrame:
    """Return an entity's normalized records from raw responses, without validating or storing."""
    return _unpack_and_normalize(
        responses.parse_bodies(_filter_entity_responses(responses_df, table)),
        table,
        settings,
    )


def refresh_entity(
    responses_df: DataFrame,
    table: Table,
    store: Store,
    settings: Settings,
    precedence: MergePrecedence = LATEST_FETCH_WINS,
) -> DataFrame:
    """Load one entity from raw responses, refresh the KPIs, and return the accepted records.

    By default, a record never overwrites a row with a later fetch time. The KPIs are updated
    incrementally from the changes.
    """
    records_df = _unpack_and_normalize(
        stage_responses(_filter_entity_responses(responses_df, table), store),
        table,
        settings,
    )
    load_records(records_df, table, store, LoadOptions(precedence=precedence))
    movements.refresh_snapshot(store, settings)
    return constraints.accepted(records_df, table, store.read)


def refresh_certificates(
    responses_df: DataFrame, store: Store, settings: Settings
) -> DataFrame:
    """Upsert certificates from responses, with precedence over stored rows, and refresh the KPIs.

    Returns every stored certificate with its `previous_status` and its `outcome`: `inserted`,
    `refreshed` if an accepted record matched it, or `untouched`.
    """
    previous_df = store.read(CERTIFICATES).selectExpr(
        "cert_id", "status AS previous_status"
    )
    accepted_df = refresh_entity(
        responses_df, CERTIFICATES, store, settings, BATCH_WINS
    )
    matched_df = accepted_df.selectExpr("cert_id", "true AS matched").distinct()
    outcome = (
        F.when(F.col("previous_status").isNull(), "inserted")
        .when(F.col("matched"), "refreshed")
        .otherwise("untouched")
    )
    return (
        store.read(CERTIFICATES)
        .join(previous_df, "cert_id", "left")
        .join(matched_df, "cert_id", "left")
        .withColumn("outcome", outcome)
        .drop("matched")
    )


def _filter_entity_responses(responses_df: DataFrame, table: Table) -> DataFrame:
    if table not in REFRESHABLE_TABLES:
        raise ValueError(f"{table.name} cannot be loaded from responses")
    return responses_df.where(F.col("feed") == FEED_BY_TABLE[table].short_name)


def _unpack_and_normalize(
    parsed_df: DataFrame, table: Table, settings: Settings
) -> DataFrame:
    # The vessel list is always an array. A single object is an error payload, even with an id.
    usable_df = parsed_df.where("is_list") if table is VESSELS else parsed_df
    return normalize(
        read_fields(responses.explode_records(usable_df), FEED_BY_TABLE[table].fields),
        table,
        settings,
    )
