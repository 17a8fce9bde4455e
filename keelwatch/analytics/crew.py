"""Crew analytics: assignment history, certificate gaps and vessel rotation pools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.graph import find_connected_components
from keelwatch.operators.lookup import join_dimension
from keelwatch.operators.ordered import (
    SUM,
    Ordering,
    add_previous_row,
    add_running_aggregates,
)
from keelwatch.settings import Settings
from keelwatch.sources.scratch import materialize


def build_assignment_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each member's vessel and rank.

    The crew table overwrites these values, so `records` must be the accepted crew records before
    merging.
    """
    columns = ["vessel_id", "rank", "fetched_at"]
    arrival_order = Ordering(["crew_member_id"], ["seq"])
    versions = records.select("crew_member_id", "seq", *columns).distinct()
    same_assignment = "vessel_id <=> previous.vessel_id AND rank <=> previous.rank"
    is_unchanged = f"previous IS NOT NULL AND {same_assignment}"
    flagged = add_previous_row(
        versions, arrival_order, columns, following=True
    ).selectExpr(
        *versions.columns,
        f"IF({is_unchanged}, 0, 1) AS starts",
        "following.fetched_at AS next_fetch",
    )
    return (
        add_running_aggregates(
            flagged, arrival_order, {"spell_no": (SUM, F.col("starts"))}
        )
        .groupBy("crew_member_id", F.col("spell_no").cast("int"), "vessel_id", "rank")
        .agg(
            F.min_by("fetched_at", "seq").alias("valid_from"),
            F.max_by("next_fetch", "seq").alias("valid_to"),
            F.count("*").alias("records"),
        )
    )


def find_certificate_gaps(
    certificates: DataFrame, members: DataFrame, settings: Settings
) -> DataFrame:
    """Return certificates that expire before their holder's current contract ends."""
    active_members = members.where(
        F.col("vessel_id").isNotNull() & (F.col("contract_end") >= settings.today)
    ).select("crew_member_id", "vessel_id", "contract_end")
    crew_certs = certificates.where("crew_member_id IS NOT NULL").drop("vessel_id")
    last_covered_date = F.greatest("expires_at", F.lit(settings.day(-1)))
    return (
        join_dimension(crew_certs, active_members, "crew_member_id", "inner")
        .where("expires_at < contract_end")
        .select(
            "cert_id",
            "crew_member_id",
            "vessel_id",
            "cert_name",
            "expires_at",
            "contract_end",
        )
        .withColumn("uncovered_days", F.datediff("contract_end", last_covered_date))
    )


def find_rotation_pools(records: DataFrame, vessels: DataFrame) -> DataFrame:
    """Group vessels into pools that share crew, directly or transitively.

    `records` contains all accepted crew records, including historical versions.
    """
    assignments = records.select("vessel_id", "crew_member_id").dropna().distinct()
    assignments = materialize(assignments, "postings")
    pools = vessels.join(
        find_connected_components(assignments, "vessel_id", "crew_member_id"),
        "vessel_id",
        "left",
    ).selectExpr("vessel_id", "coalesce(root, vessel_id) AS pool_id")

    # All of a member's vessels are in the same pool, so count the member once under any of them.
    crew_sizes = (
        assignments.groupBy("crew_member_id")
        .agg(F.min("vessel_id").alias("vessel_id"))
        .groupBy("vessel_id")
        .agg(F.count("*").alias("members"))
    )
    pool_sizes = (
        pools.join(crew_sizes, "vessel_id", "left")
        .groupBy("pool_id")
        .agg(
            F.count("*").alias("pool_vessels"),
            F.coalesce(F.sum("members"), F.lit(0)).alias("pool_members"),
        )
    )
    return join_dimension(pools, pool_sizes, "pool_id")
