"""Fleet-wide planning: per-vessel worklists, spare part balancing and vessel entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.frames import union_all
from keelwatch.operators.graph import find_connected_components
from keelwatch.operators.lookup import join_dimension
from keelwatch.operators.ordered import Ordering, add_row_number
from keelwatch.plans import reports
from keelwatch.settings import Settings
from keelwatch.sources.scratch import materialize
from keelwatch.sources.store import TableSource


def build_worklist(source: TableSource, settings: Settings) -> DataFrame:
    """Rank each vessel's action items by urgency.

    Items are open jobs, open QHSE reports, certificates whose status is not `valid`, and expiring
    contracts.
    """
    expiring_contracts = reports.get_crew_contracts(source, settings).where(
        F.col("vessel_id").isNotNull()
        & (F.col("days_left") <= settings.contract_warning_days)
    )
    flagged_certs = reports.get_certificates(source).where("status <> 'valid'")
    sources_by_kind = {
        "job": (reports.get_open_jobs(source), "job_id", "job_name", "due_date"),
        "qhse": (reports.get_open_qhse(source), "report_id", "title", "due_date"),
        "certificate": (flagged_certs, "cert_id", "cert_name", "expires_at"),
        "contract": (expiring_contracts, "crew_member_id", "crew_name", "contract_end"),
    }
    items = union_all(
        df.select(F.lit(kind), id_col, "vessel_id", title_col, deadline_col).toDF(
            "kind", "item_id", "vessel_id", "title", "deadline"
        )
        for kind, (df, id_col, title_col, deadline_col) in sources_by_kind.items()
    ).withColumn("days_left", F.datediff("deadline", F.lit(settings.today)))
    urgency_order = Ordering(
        ["vessel_id"], [F.asc_nulls_last("deadline"), "kind", "item_id"]
    )
    return add_row_number(items, urgency_order, "urgency")


def compute_stock_balance(parts: DataFrame) -> DataFrame:
    """Compare fleet-wide shortfall and surplus for each part that is understocked on any vessel."""
    balance = F.col("quantity").cast("bigint") - F.col("min_quantity")
    donor = F.when(balance > 0, F.struct((-balance).alias("need"), "vessel_id"))
    shortfall = F.sum(F.greatest(-balance, F.lit(0)))
    surplus = F.sum(F.greatest(balance, F.lit(0)))
    return (
        parts.where("quantity IS NOT NULL")
        .groupBy("part_id")
        .agg(
            F.count_if(balance < 0).alias("vessels_short"),
            shortfall.alias("shortfall"),
            surplus.alias("surplus"),
            F.greatest(shortfall - surplus, F.lit(0)).alias("to_order"),
            F.min(donor)["vessel_id"].alias("best_donor"),
        )
        .where("vessels_short > 0")
    )


def resolve_vessel_identities(records: DataFrame) -> DataFrame:
    """Group vessel ids that refer to the same ship, linked transitively by shared IMO numbers.

    `records` contains all transformed vessel records, including historical versions.
    """
    imo_pairs = materialize(
        records.select("vessel_id", "imo_number").distinct(), "hulls"
    )
    roots = find_connected_components(
        imo_pairs.where("imo_number <> ''"), "vessel_id", "imo_number"
    )
    duplicate_counts = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    groups = (
        imo_pairs.select("vessel_id")
        .distinct()
        .join(roots, "vessel_id", "left")
        .selectExpr("vessel_id", "coalesce(root, vessel_id) AS group_id")
    )
    return join_dimension(groups, duplicate_counts, "group_id").selectExpr(
        "vessel_id", "group_id", "1 + coalesce(others, 0) AS group_size"
    )
