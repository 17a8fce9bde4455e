"""Generate a synthetic fleet of any size, with uniform vessels, for scalability tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from keelwatch import Landing, Layout
from keelwatch.schema import feeds

# Scaled down so that a few thousand vessels are partitioned like a fleet 1,000 times larger.
FINE_LAYOUT = Layout(bucket_bytes=48 << 10, row_group_rows=256, page_rows=32)
PER_VESSEL = 10
DAYS = 3


def large_fleet(spark: SparkSession, num_vessels: int) -> Landing:
    """Generate feeds where vessel `V7` owns entities 70-79. Time series cover May 27-29."""
    date_expr = f"date_sub(DATE '2026-05-29', CAST(id % {DAYS} AS INT))"
    payload_specs = {
        feeds.VESSELS: (1, "'id', owner, 'name', 'Ship ' || owner"),
        feeds.COMPONENTS: (PER_VESSEL, "'id', 'E' || id, 'name', 'Engine ' || id"),
        feeds.CREW: (
            PER_VESSEL,
            "'id', 'M' || id, 'vesselId', owner, 'contractEnd', '2027-01-01'",
        ),
        feeds.CONTRACTS: (0, "'endDate', ''"),
        feeds.JOBS: (PER_VESSEL, "'id', 'J' || id, 'dueDate', '2027-01-01'"),
        feeds.CERTIFICATES: (PER_VESSEL, "'id', 'C' || id, 'expiryDate', '2027-01-01'"),
        feeds.VOYAGES: (1, "'id', 'T' || id"),
        feeds.STOCK: (1, "'id', 'filter', 'quantity', 1"),
        feeds.QHSE: (1, "'id', 'Q' || id"),
        feeds.RUNNING_HOURS: (
            PER_VESSEL * DAYS,
            f"'componentId', 'E' || id DIV {DAYS}, 'date', {date_expr}, 'hours', 20 * day({date_expr})",
        ),
        feeds.REST_HOURS: (
            PER_VESSEL * DAYS,
            f"'crewMemberId', 'M' || id DIV {DAYS}, 'date', {date_expr}, 'restHours', 9",
        ),
    }
    feed_dfs = {
        feed: spark.range(0, num_vessels * rows_per_vessel, numPartitions=8)
        .selectExpr("id", f"'V' || id DIV {max(rows_per_vessel, 1)} AS owner")
        .selectExpr(
            f"id - {num_vessels * rows_per_vessel} AS seq",
            "TIMESTAMP '2026-05-30 03:00' AS fetched_at",
            "owner AS vessel_id",
            "owner AS crew_member_id",
            "'active' AS job_feed",
            f"to_json(named_struct({fields})) AS payload",
        )
        .select(feed.columns)
        for feed, (rows_per_vessel, fields) in payload_specs.items()
    }
    return Landing.of(spark, feed_dfs)
