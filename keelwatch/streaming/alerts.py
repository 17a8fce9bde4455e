"""Emit one alert each time a certificate's status changes to critical or expired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.rules import ALERT_CERTIFICATE_STATUSES
from keelwatch.operators import constraints, merge
from keelwatch.operators.constraints import TableReader
from keelwatch.operators.lookup import join_dimension
from keelwatch.operators.ordered import Ordering, add_previous_row
from keelwatch.plans import writes
from keelwatch.plans.normalize import transformed
from keelwatch.schema import feeds
from keelwatch.schema.tables import CERTIFICATES, PeriodPartitioning, Table
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.pruning import read_candidate_rows, with_own_parents
from keelwatch.sources.scratch import materialize_temporarily
from keelwatch.sources.store import Store
from keelwatch.streaming.deliveries import StreamJob

ALERT_LOG = Table(
    "certificate_alerts",
    columns={
        "seq": "bigint",
        "cert_id": "string",
        "vessel_id": "string",
        "fetched_at": "timestamp",
        "expires_at": "date",
        "status": "string",
        "previous_status": "string",
    },
    key=("seq",),
    bookkeeping={},
    period=PeriodPartitioning("fetched_at"),
)
LAST_STATUS = Table(
    "stream_state/certificate_status",
    columns={"cert_id": "string", "status": "string"},
    key=("cert_id",),
)


def certificate_alerts(store: Store, settings: Settings) -> StreamJob:
    """Build a job that appends each certificate's transitions to an alert status to `ALERT_LOG`."""

    def get_valid_statuses(records: DataFrame, read_parent: TableReader) -> DataFrame:
        columns = [name for name in ALERT_LOG.columns if name != "previous_status"]
        return (
            constraints.accepted(records, CERTIFICATES, read_parent)
            .select(columns)
            .distinct()
        )

    def process_batch(batch: Landing) -> None:
        records = transformed(batch, CERTIFICATES, settings)
        with (
            with_own_parents(store, CERTIFICATES, records) as validation_inputs,
            materialize_temporarily(
                get_valid_statuses(*validation_inputs), "statuses"
            ) as statuses,
        ):
            last_status = read_candidate_rows(
                store, LAST_STATUS, statuses.select(*LAST_STATUS.key)
            )
            # Write the log before the state. If the job fails between the two writes, the retry
            # detects the same alerts and deduplicates them against the log.
            writes.append_new_rows(
                store, ALERT_LOG, detect_new_alerts(statuses, last_status), statuses
            )
            writes.merge_into(store, LAST_STATUS, statuses, merge.HIGHEST_SEQ_WINS)

    return StreamJob([feeds.CERTIFICATES], process_batch)


def detect_new_alerts(statuses: DataFrame, last_status: DataFrame) -> DataFrame:
    """Return the distinct transitions to an alert status, given each certificate's last status."""
    state = last_status.selectExpr(
        "cert_id", "seq AS known_seq", "status AS known_status"
    )
    updates = join_dimension(statuses, state, "cert_id").where(
        "known_seq IS NULL OR seq > known_seq"
    )
    return (
        add_previous_row(updates, Ordering(["cert_id"], ["seq"]), ["status"])
        .withColumn("previous_status", F.coalesce("previous.status", "known_status"))
        .where(F.col("status").isin(*ALERT_CERTIFICATE_STATUSES))
        .where("status IS DISTINCT FROM previous_status")
        .select(*ALERT_LOG.columns)
    )
