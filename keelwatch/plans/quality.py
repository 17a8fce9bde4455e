"""Data-quality reports on the landed records, before anything is merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.operators import constraints
from keelwatch.operators.frames import repartition_by_row_count, union_all
from keelwatch.operators.lookup import join_dimension
from keelwatch.plans.extract import (
    DATED_FEEDS,
    FEED_BY_TABLE,
    Mode,
    in_window,
    get_requestable_vessels,
)
from keelwatch.plans.invariants import violates_invariant
from keelwatch.plans.normalize import listed
from keelwatch.schema import feeds, tables
from keelwatch.schema.tables import ENTITIES, Table
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.store import TableSource

# Entities whose records contain numeric values or key dates. The others only have derived statuses.
_TABLES_WITH_MEASURES = (
    tables.RUNNING_HOURS,
    tables.MAINTENANCE_JOBS,
    tables.REST_VIOLATIONS,
    tables.VOYAGES,
    tables.PARTS,
)


def find_duplicate_keys(landing: Landing, settings: Settings) -> DataFrame:
    """Return the natural keys shared by two or more records, whether or not their values match."""

    def select_keys(table: Table) -> DataFrame:
        records = listed(landing, table, settings).dropna(subset=table.key)
        return records.select(
            _entity_column(table),
            F.col(table.key[0]).alias("key_id"),
            _second_key_column(table).alias("key_rest"),
            "seq",
            "fetched_at",
        )

    key_columns = ("entity", "key_id", "key_rest")
    row_count = union_all(
        landing.read(FEED_BY_TABLE[table]).select() for table in ENTITIES
    ).count()
    # Salt by seq block and pre-aggregate, so that a hot key is spread across partitions.
    salted_df = union_all(map(select_keys, ENTITIES)).withColumn(
        "block", F.shiftright("seq", 16)
    )
    block_counts = (
        repartition_by_row_count(salted_df, row_count, *key_columns, "block")
        .distinct()
        .groupBy(*key_columns, "block", "fetched_at")
        .agg(
            F.count("*").alias("records"),
            F.min("seq").alias("low"),
            F.max("seq").alias("high"),
        )
    )
    return (
        repartition_by_row_count(block_counts.drop("block"), row_count, *key_columns)
        .groupBy(*key_columns)
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("fetched_at").alias("runs"),
            F.min("low").alias("first_seq"),
            F.max("high").alias("last_seq"),
        )
        .where("records > 1")
    )


def find_row_rule_violations(
    landing: Landing, settings: Settings, *, strict: bool = False
) -> DataFrame:
    """Return one row per record and column that violates a not-null, range or enum constraint.

    With `strict`, any violation raises `RecordsRejected`.
    """

    def find_violations(table: Table) -> DataFrame:
        _, rejected_df = constraints.split(
            listed(landing, table, settings), table, strict=strict
        )
        record_id = F.col(table.key[0]).alias("record_id")
        return _explode_reasons(rejected_df).select(
            _entity_column(table), "seq", "column_name", "rule", record_id
        )

    return union_all(map(find_violations, _TABLES_WITH_MEASURES)).distinct()


def find_foreign_key_violations(
    landing: Landing, parents: TableSource, settings: Settings
) -> DataFrame:
    """Return one row per record and foreign key with no stored vessel, component or crew member."""

    def find_orphans(table: Table) -> DataFrame:
        validated_df = constraints.add_validation_columns(
            listed(landing, table, settings), table, parents.read
        )
        fk_columns = [fk.column for fk in table.foreign_keys]
        fk_values = [
            F.when(F.col("column_name") == name, F.col(name)) for name in fk_columns
        ]
        return (
            _explode_reasons(constraints.rejected(validated_df))
            .where(F.col("rule") == constraints.UNKNOWN_PARENT)
            .select(
                _entity_column(table),
                "seq",
                "column_name",
                F.coalesce(*fk_values).alias("missing_id"),
            )
        )

    return union_all(
        find_orphans(table) for table in ENTITIES if table.foreign_keys
    ).distinct()


def find_invariant_violations(landing: Landing, settings: Settings) -> DataFrame:
    """Return the records that a dry run counts as invariant violations."""
    return union_all(
        listed(landing, table, settings)
        .where(violates_invariant(table))
        .select(_entity_column(table), "seq", F.col(table.key[0]).alias("record_id"))
        for table in ENTITIES
    ).distinct()


def compute_window_membership(landing: Landing, settings: Settings) -> DataFrame:
    """Flag whether each record of the dated feeds falls in the nightly and weekly load windows."""
    return union_all(
        landing.fields(feed).select(
            F.lit(feed.name).alias("feed"),
            "seq",
            in_window(feed, settings, Mode.DELTA).alias("in_delta"),
            in_window(feed, settings, Mode.CATCH_UP).alias("in_full"),
        )
        for feed in DATED_FEEDS
    ).distinct()


def compute_vessel_coverage(landing: Landing, vessels: DataFrame) -> DataFrame:
    """Report whether each vessel is stored and requestable, and its record count per vessel feed."""
    vessel_feeds = [feed for feed in feeds.ALL_FEEDS if "vessel_id" in feed.context]
    vessel_refs = [
        vessels.selectExpr("vessel_id", "'stored' AS source"),
        get_requestable_vessels(landing).selectExpr(
            "vessel_id", "'requestable' AS source"
        ),
        union_all(
            landing.read(feed).selectExpr(
                "vessel_id", f"'{feed.short_name}' AS source", "seq"
            )
            for feed in vessel_feeds
        ).distinct(),
    ]

    def count_source_rows(source: str) -> Column:
        return F.count_if(F.col("source") == source)

    return (
        union_all(vessel_refs)
        .groupBy("vessel_id")
        .agg(
            *[
                (count_source_rows(flag) > 0).alias(flag)
                for flag in ("stored", "requestable")
            ],
            *[
                count_source_rows(feed.short_name).alias(feed.short_name)
                for feed in vessel_feeds
            ],
            F.count("seq").alias("records"),
        )
        .where("stored OR records > 0")
        .drop("records")
    )


def find_stale_rows(
    landing: Landing, source: TableSource, settings: Settings
) -> DataFrame:
    """Return the stored rows that were expected in the run date's fetch but are missing from it.

    Loads never delete, so these rows still contribute to the KPIs. A record counts as received even
    if it was rejected. `vessel_answered` distinguishes a row that was dropped from the feed from
    one whose vessel returned no data.
    """
    may_be_absent = {
        tables.CERTIFICATES: F.lit(False),
        tables.PARTS: F.lit(False),
        tables.MAINTENANCE_JOBS: F.col("status") == "done",
        tables.VOYAGES: F.isnotnull("arrival_date")
        | (F.to_date("departure_date") > settings.today),
        tables.QHSE_REPORTS: (F.col("status") == "closed")
        | (F.col("due_date") > settings.day(settings.qhse_due_days)),
    }
    last_run = landing.fetched_since(settings.midnight())

    def find_stale_in_table(table: Table) -> DataFrame:
        stale_keys = (
            listed(landing, table, settings)
            .groupBy(*table.key)
            .agg(F.max("fetched_at").alias("last_seen"))
            .where(F.col("last_seen") < settings.midnight())
        )
        expected_df = source.read(table).where(~may_be_absent[table].eqNullSafe(True))
        reporting_vessels = last_run.read(FEED_BY_TABLE[table]).selectExpr(
            "vessel_id", "true AS answered"
        )
        stale_df = expected_df.join(stale_keys, list(table.key))
        return join_dimension(
            stale_df, reporting_vessels.distinct(), "vessel_id"
        ).select(
            _entity_column(table),
            F.col(table.key[0]).alias("record_id"),
            "vessel_id",
            "last_seen",
            F.datediff(F.lit(settings.today), "last_seen").alias("days_unseen"),
            F.isnotnull("answered").alias("vessel_answered"),
        )

    return union_all(map(find_stale_in_table, may_be_absent))


def _explode_reasons(rejected_df: DataFrame) -> DataFrame:
    return rejected_df.selectExpr("*", "explode(reasons) AS reason").selectExpr(
        "*",
        "split_part(reason, ':', 1) AS column_name",
        "split_part(reason, ':', 2) AS rule",
    )


def _entity_column(table: Table) -> Column:
    return F.lit(table.name).alias("entity")


def _second_key_column(table: Table) -> Column:
    """Return the second key column as a string, or an empty string for a single-column key."""
    if len(table.key) == 1:
        return F.lit("")
    column = table.key[1]
    if table.columns[column] == "timestamp":
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(column).cast("string")
