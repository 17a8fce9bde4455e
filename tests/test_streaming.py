"""Tests that streaming results match the batch load despite replays, crashes and restarts."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from keelwatch import Landing, Layout, LoadOptions, Store, run_load
from keelwatch.queries.cross_check import build_sql_statements
from keelwatch.schema import tables
from keelwatch.streaming import alerts, compliance, crew
from tests.comparison import assert_same_rows, open_feeds
from tests.crashing_store import CrashingStore
from tests.landing_files import write_feed

SQL = build_sql_statements()
# Each delivery lists fractional ranges of its feed in seq order. The last also replays older rows.
DELIVERIES = [[(0, 0.4)], [(0.4, 0.7)], [(0.1, 0.3), (0.6, 1)]]
AHEAD_THEN_BEHIND = [[(0, 0.6)], [], [(0.5, 1)]]


@pytest.fixture(scope="module")
def parents(spark, settings, messy_folder, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("parents"))
    options = LoadOptions(
        entities=("vessels", "components", "crew_members"), publish=False
    )
    run_load(Landing.open(spark, messy_folder), store, settings, options)
    return store.root.path


@pytest.fixture
def store(spark, parents, tmp_path):
    """Return a store with buckets small enough to be split between deliveries."""
    return CrashingStore(
        spark, shutil.copytree(parents, tmp_path / "store"), Layout(3000)
    )


@pytest.fixture
def expected(messy_folder):
    database = open_feeds(messy_folder)
    return lambda name: database.sql(SQL.get(name, f"FROM {name}"))


@pytest.fixture
def follow(spark, expected, tmp_path):
    """Run a streaming job on each delivery, injecting a crash and restart on the second."""

    def run_deliveries(job, store, crash_after, schedules=None):
        input_dir = tmp_path / "inbox"
        checkpoint = str(tmp_path / "checkpoint")
        for index in range(len(DELIVERIES)):
            for feed in job.feeds:
                rows = expected(feed.name).order("seq").to_arrow_table().to_pylist()
                ranges = (schedules or {}).get(feed.name, DELIVERIES)[index]
                slices = [
                    slice(int(a * len(rows)), int(b * len(rows))) for a, b in ranges
                ]
                batch = [row for row_slice in slices for row in rows[row_slice]]
                write_feed(
                    input_dir / f"{feed.name}.parquet" / f"{index}.parquet",
                    feed.name,
                    batch,
                )
            if index == 1:
                store.armed = crash_after
                with pytest.raises(StreamingQueryException, match="a made-up crash"):
                    job.drain(spark, str(input_dir), checkpoint)
            job.drain(spark, str(input_dir), checkpoint)

    return run_deliveries


def test_joins_crew_to_contracts_regardless_of_arrival_order(
    spark, parents, settings, follow, expected, tmp_path
):
    ignore_crew = shutil.ignore_patterns("crew_members")
    store = CrashingStore(
        spark, shutil.copytree(parents, tmp_path / "store", ignore=ignore_crew)
    )
    job = crew.crew_load(store, settings)
    follow(job, store, crew.LISTED_CREW, schedules={"raw_contracts": AHEAD_THEN_BEHIND})
    members_df = store.read(tables.CREW_MEMBERS)
    assert_same_rows(
        members_df.toArrow(), expected("load_crew_members").to_arrow_table()
    )


@pytest.mark.parametrize("crash_after", [alerts.ALERT_LOG, alerts.LAST_STATUS])
def test_alerts_once_per_certificate_status_change(
    store, settings, follow, expected, crash_after
):
    follow(alerts.certificate_alerts(store, settings), store, crash_after)
    records = (
        expected("certificate_records")
        .filter("accepted")
        .select("seq, cert_id, status")
    )
    transitions, last_status = [], {}
    for seq, cert_id, status in sorted(records.fetchall()):
        if status in ("critical", "expired") and status != last_status.get(cert_id):
            transitions.append((seq, status, last_status.get(cert_id)))
        last_status[cert_id] = status
    alerts_df = store.read(alerts.ALERT_LOG).select("seq", "status", "previous_status")
    assert sorted(alerts_df.collect()) == transitions


@pytest.mark.parametrize(
    "crash_after", [compliance.DAILY_COMPLIANCE, compliance.MEMBER_DAYS]
)
def test_compliance_counts_each_member_once_per_day(
    store, settings, follow, expected, crash_after
):
    follow(compliance.rest_compliance(store, settings), store, crash_after)
    counts = (
        expected("rest_records")
        .filter("period_date IS NOT NULL")
        .aggregate(
            """vessel_id, period_date, count(DISTINCT crew_member_id) AS members_reported,
               count(DISTINCT crew_member_id) FILTER (rested < 10) AS members_short,
               min(rested) AS least_rest"""
        )
    )
    assert_same_rows(
        store.read(compliance.DAILY_COMPLIANCE).toArrow(), counts.to_arrow_table()
    )
