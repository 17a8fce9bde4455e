"""Command-line interface: `python -m keelwatch <command>`. A failed load exits with status 1."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from keelwatch.plans import (
    drilldown,
    export,
    history,
    kpi,
    movements,
    purge,
    quarantine,
    readings,
    refresh,
    reports,
    retry,
    runs,
    schedule,
    views,
)
from keelwatch.plans.audit import LoadFailed, create_counts_df
from keelwatch.plans.direct import DirectReports
from keelwatch.plans.extract import Mode
from keelwatch.plans.load import LoadOptions, run_load
from keelwatch.schema import tables
from keelwatch.session import start_session
from keelwatch.settings import Settings
from keelwatch.sources.landing import (
    Landing,
    has_responses,
    ingest_delivery,
    read_responses,
)
from keelwatch.sources.store import Store
from keelwatch.streaming import alerts, compliance, crew, loads

ENTITY_NAMES = tuple(table.name for table in tables.ENTITIES)
# Entities not listed here use the generic streaming job, `loads.entity_load`.
SPECIAL_STREAMS = {
    tables.CREW_MEMBERS.name: crew.crew_load,
    "kpi": loads.kpi_refresh,
    "daily_snapshots": loads.daily_snapshots,
    "certificate_alerts": alerts.certificate_alerts,
    "rest_compliance": compliance.rest_compliance,
}
STORED_TABLES = (
    *tables.ENTITIES,
    tables.METER_STATE,
    tables.KPI_SNAPSHOTS,
    *quarantine.QUARANTINE_TABLES.values(),
    alerts.ALERT_LOG,
    alerts.LAST_STATUS,
    compliance.DAILY_COMPLIANCE,
    compliance.MEMBER_DAYS,
    crew.LISTED_CREW,
    crew.CONTRACT_RESPONSES,
    runs.PROGRESS,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keelwatch").setLevel(logging.INFO)
    spark = start_session()
    settings = Settings.from_conf(spark, datetime.now(timezone.utc))
    try:
        args.command(spark, replace(settings, now=args.now or settings.now), args)
    except LoadFailed as exc:
        exc.audit.to_frame(spark).show(truncate=False)
        return 1
    return 0


def _run_land(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Add a folder of fetched feeds to the landing, filed by fetch day."""
    print(
        *ingest_delivery(spark, args.delivery, args.landing, args.landing_format),
        sep="\n",
    )


def _load(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Load landed feeds into the store and publish the KPI snapshot."""
    options = LoadOptions(
        Mode(args.mode),
        tuple(args.entity or ENTITY_NAMES),
        dry_run=args.dry_run,
        strict=args.strict,
        recompute_deltas=args.recompute_deltas,
    )
    landing = _landing(spark, args)
    if args.since:
        landing = landing.fetched_since(args.since)
    else:
        landing = schedule.scope_landing(landing, settings, options.mode)
    audit = run_load(landing, Store(spark, args.store), settings, options)
    audit.to_frame(spark).show(truncate=False)


def _run_refresh(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Load one entity from the day's whole responses and refresh the KPIs."""
    responses = _read_responses(spark, settings, args)
    refresh.refresh_entity(
        responses, tables.get_entity(args.entity), Store(spark, args.store), settings
    )


def _run_retry(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Release the quarantined records whose parent has been stored since, and refresh the KPIs."""
    outcomes = retry.retry_quarantined(Store(spark, args.store), settings)
    outcomes.groupBy("entity").pivot(
        "outcome", ["applied", "superseded", "held"]
    ).count().show()


def _run_publish(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Publish the day's KPI snapshot from the stored tables."""
    kpi.publish(Store(spark, args.store), settings)


def _run_backfill(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Rebuild the KPI snapshots of past days from what was known on each."""
    history.backfill(
        _landing(spark, args), Store(spark, args.store), settings, args.days
    )


def _run_purge(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Delete the vessels, components and crew that are not listed today, and republish the KPIs."""
    responses_exist = has_responses(spark, args.landing, args.landing_format)
    responses = _read_responses(spark, settings, args) if responses_exist else None
    listed_ids = schedule.get_listed_ids(_landing(spark, args), settings, responses)
    for table, ids in listed_ids.items():
        if ids.isEmpty():
            raise SystemExit(
                f"no usable {table.name} have landed today; refusing to purge"
            )
    purge_counts = schedule.purge_unlisted(
        Store(spark, args.store), listed_ids, settings
    )
    create_counts_df(spark, purge_counts, purge.PurgeCounts).show(truncate=False)


def _run_correct_deltas(
    spark: SparkSession, settings: Settings, args: Namespace
) -> None:
    """Recompute the meter deltas that late readings have left stale, and republish the KPIs."""
    store = Store(spark, args.store)
    print(f"{readings.correct_stale_deltas(store).revised_deltas} deltas corrected")
    movements.refresh_snapshot(store, settings)


def _run_compact(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Merge every table's appended files, and list the folders that are no longer needed."""
    store = Store(spark, args.store)
    for table in STORED_TABLES:
        store.compact(table)
        if table is tables.RUNNING_HOURS:
            readings.update_state(store)
        for path in store.superseded(table):
            print(path)


def _run_reports(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Write the dashboard's nine result sets from the store."""
    store = Store(spark, args.store)
    _write_bundle(
        spark,
        reports.bundle(store, kpi.read_snapshot(store), settings, args.vessel),
        args,
    )


def _run_direct_reports(
    spark: SparkSession, settings: Settings, args: Namespace
) -> None:
    """Write the dashboard's nine result sets straight from the feeds."""
    _write_bundle(
        spark, DirectReports(_landing(spark, args), settings).bundle(args.vessel), args
    )


def _run_vessel(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Write everything that is stored about the vessels with these ids."""
    records = drilldown.records(Store(spark, args.store), *args.ids)
    sorted_records = records.orderBy("vessel_id", "entity", "record_id", "event_at")
    export.write_export(spark, {"records": sorted_records}, args.to, args.format)
    print(export.get_latest_export_path(spark, args.to))


def _run_export(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Export the fleet report's summary and detail sections."""
    store = Store(spark, args.store)
    bundle = reports.bundle(store, kpi.read_snapshot(store), settings, args.vessel)
    if args.printed:
        sections = export.build_printed_sections(
            bundle, args.section or export.DETAIL_SECTIONS
        )
    else:
        sections = export.build_sections(
            bundle, settings, args.section or export.SECTIONS
        )
    export.write_export(spark, sections, args.to, args.format)
    print(export.get_latest_export_path(spark, args.to))


def _run_sql(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Run a SQL statement on the stored tables and show its first rows."""
    views.register_views(Store(spark, args.store), settings)
    spark.sql(args.statement).show(args.rows, truncate=False)


def _run_stream(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Follow the landing folder and process each delivery."""
    store = Store(spark, args.store)
    if args.job == "kpi":
        job = loads.kpi_refresh(store, settings, fixed_clock=args.now is not None)
    elif args.job in SPECIAL_STREAMS:
        job = SPECIAL_STREAMS[args.job](store, settings)
    else:
        job = loads.entity_load(store, settings, [tables.get_entity(args.job)])
    job.start(
        spark,
        args.landing,
        args.checkpoint,
        every=args.every,
        file_format=args.landing_format,
    ).awaitTermination()


def _landing(spark: SparkSession, args: Namespace) -> Landing:
    return Landing.open(spark, args.landing, args.landing_format)


def _read_responses(
    spark: SparkSession, settings: Settings, args: Namespace
) -> DataFrame:
    responses = read_responses(spark, args.landing, args.landing_format, settings.today)
    return schedule.filter_current_responses(responses, settings)


def _write_bundle(spark: SparkSession, bundle: dict, args: Namespace) -> None:
    sorted_reports = {
        name: reports.sort_report(name, df) for name, df in bundle.items()
    }
    export.write_export(spark, sorted_reports, args.to, args.format)
    print(export.get_latest_export_path(spark, args.to))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    landing = ArgumentParser(add_help=False)
    landing.add_argument("--landing", required=True, help="the folder of landed feeds")
    landing.add_argument(
        "--landing-format", choices=["parquet", "json"], default="parquet"
    )
    store = ArgumentParser(add_help=False)
    store.add_argument("--store", required=True, help="the folder of stored tables")
    output = ArgumentParser(add_help=False)
    output.add_argument("--to", required=True, help="the folder to write into")
    output.add_argument("--format", choices=list(export.FORMAT_OPTIONS), default="csv")
    report = ArgumentParser(add_help=False, parents=[output])
    report.add_argument("--vessel", help="keep only the vessels with this name")

    parser = ArgumentParser(
        prog="keelwatch", description="Fleet-operations analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.add_argument(
            "--now",
            type=_parse_timestamp,
            help="run as of this moment instead of the clock's",
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("land", _run_land, landing).add_argument(
        "delivery", help="a folder of fetched feeds"
    )
    load_parser = add_command("load", _load, landing, store)
    load_parser.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.DELTA.value
    )
    load_parser.add_argument(
        "--since", type=_parse_timestamp, help="read all feeds from this moment on"
    )
    load_parser.add_argument(
        "--entity", action="append", choices=ENTITY_NAMES, help="default: all"
    )
    load_parser.add_argument(
        "--dry-run", action="store_true", help="transform and count, write nothing"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail an entity that has rejects"
    )
    load_parser.add_argument(
        "--recompute-deltas", action="store_true", help="correct stale meter deltas"
    )
    refresh_parser = add_command("refresh", _run_refresh, landing, store)
    refreshable_names = [table.name for table in refresh.REFRESHABLE_TABLES]
    refresh_parser.add_argument(
        "--entity", choices=refreshable_names, default=tables.CERTIFICATES.name
    )
    add_command("retry", _run_retry, store)
    add_command("publish", _run_publish, store)
    add_command("backfill", _run_backfill, landing, store).add_argument(
        "--days", type=int, default=7
    )
    add_command("purge", _run_purge, landing, store)
    add_command("correct-deltas", _run_correct_deltas, store)
    add_command("compact", _run_compact, store)
    add_command("reports", _run_reports, store, report)
    add_command("direct-reports", _run_direct_reports, landing, report)
    add_command("vessel", _run_vessel, store, output).add_argument(
        "ids", nargs="+", metavar="id"
    )
    export_parser = add_command("export", _run_export, store, report)
    export_parser.add_argument("--section", action="append", choices=export.SECTIONS)
    export_parser.add_argument(
        "--printed", action="store_true", help="the details as finished text"
    )
    sql_parser = add_command("sql", _run_sql, store)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--rows", type=int, default=20)
    stream_parser = add_command("stream", _run_stream, landing, store)
    stream_parser.add_argument("job", choices=sorted({*ENTITY_NAMES, *SPECIAL_STREAMS}))
    stream_parser.add_argument(
        "--checkpoint", required=True, help="where the job keeps its progress"
    )
    stream_parser.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )
    return parser
