"""Weekly backfill of readings and violations that arrived too late for the nightly load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.concurrency import map_parallel
from keelwatch.operators import merge
from keelwatch.operators.frames import union_all
from keelwatch.plans.extract import FEED_BY_TABLE, Mode
from keelwatch.plans.load import LoadOptions, load_records, run_load
from keelwatch.plans.normalize import transformed
from keelwatch.schema.tables import REST_VIOLATIONS, RUNNING_HOURS, Table
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.store import Store

# Maps each time series table to its hours column.
SERIES_VALUE_COLUMNS = {
    RUNNING_HOURS: "hours_value",
    REST_VIOLATIONS: "rest_hours_actual",
}


def days_late(table: Table) -> Column:
    """Return the number of days from a time series row's event date to its fetch date."""
    return F.datediff("fetched_at", table.period.column)


def stage_series_feeds(landing: Landing) -> None:
    """Stage the time series feeds so that a load followed by a catch-up parses them only once."""
    map_parallel(
        landing.spark,
        landing.parse_once,
        [FEED_BY_TABLE[table] for table in SERIES_VALUE_COLUMNS],
    )


def load_on_time_records(
    landing: Landing, store: Store, settings: Settings, first_load_date: date
) -> None:
    """Load the time series as if by a full load on `first_load_date` followed by nightly runs."""

    def load_table(table: Table) -> None:
        in_lookback_window = days_late(table).between(0, settings.delta_days)
        is_on_time = in_lookback_window | (F.to_date("fetched_at") <= first_load_date)
        on_time_df = transformed(landing, table, settings).where(is_on_time)
        raw_df = landing.read(FEED_BY_TABLE[table])
        load_records(on_time_df, table, store, LoadOptions(count_records=False), raw_df)

    map_parallel(store.spark, load_table, SERIES_VALUE_COLUMNS)


def load_late_records(landing: Landing, store: Store, settings: Settings) -> DataFrame:
    """Merge the full history of both time series into the store and return the inserted rows."""
    pre_load_dfs = {table: store.read(table) for table in SERIES_VALUE_COLUMNS}
    table_names = tuple(table.name for table in SERIES_VALUE_COLUMNS)
    options = LoadOptions(
        Mode.CATCH_UP, table_names, count_records=False, publish=False
    )
    run_load(landing, store, settings, options)
    return union_all(
        merge.get_new_rows(
            pre_load_dfs[table], store.read(table, bookkeeping=True), table
        ).select(
            F.lit(table.name).alias("entity"),
            F.col(table.key[0]).alias("subject_id"),
            F.to_timestamp(table.period.column).alias("event_at"),
            F.col(hours_col).cast("decimal(10,2)").alias("hours"),
            "fetched_at",
            days_late(table).alias("days_late"),
        )
        for table, hours_col in SERIES_VALUE_COLUMNS.items()
    )
