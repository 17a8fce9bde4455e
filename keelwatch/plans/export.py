"""Export the fleet report to files: a summary of six metrics and up to seven detail sections."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelwatch.concurrency import map_parallel
from keelwatch.functions import text
from keelwatch.operators.frames import empty_frame, union_all
from keelwatch.plans import headlines, reports
from keelwatch.settings import Settings
from keelwatch.sources.folders import Folder, commit, get_latest_commit, next_version

SUMMARY_METRICS = (
    "engine_hours",
    "jobs_overdue",
    "certs_critical",
    "rest_violations_30d",
    "qhse_overdue",
    "parts_below_min",
)

# Section name -> (source report, key columns, output columns after `vessel_name`).
DETAIL_SECTIONS = {
    "maintenance": ("jobs", "job_id", "job_name status due_date"),
    "certificates": (
        "certs",
        "cert_id",
        "cert_name cert_type status expires_at days_until_expiry",
    ),
    "rest": (
        "violations",
        "crew_member_id period_date",
        "crew_name rank period_date rest_hours_actual deficit_hours severity",
    ),
    "qhse": ("qhse", "report_id", "title report_type priority status due_date"),
    "stock": (
        "parts",
        "part_id vessel_id",
        "part_name part_number quantity min_quantity unit",
    ),
    "voyages": (
        "voyages",
        "voyage_id",
        "departure_port arrival_port departure_date arrival_date duration_days status",
    ),
    "contracts": (
        "crew",
        "crew_member_id",
        "crew_name rank nationality contract_start contract_end days_left",
    ),
}
PRINTED_COLUMNS = (
    "section",
    "key_id",
    "key_rest",
    *[f"cell_{number}" for number in range(1, 8)],
)
SECTIONS = ("summary", *DETAIL_SECTIONS)

# These options let quotes, line breaks, leading/trailing whitespace and microseconds round-trip.
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_OPTIONS,
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}
# CSV quotes empty strings but not nulls. Spark reads both as null unless `nullValue` is overridden.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\0"}


def build_sections(
    bundle: Mapping[str, DataFrame],
    settings: Settings,
    names: Collection[str] = SECTIONS,
) -> dict[str, DataFrame]:
    """Build the requested sections from a report bundle. Raises `ValueError` for unknown names."""
    _validate_section_names(names, SECTIONS)
    details = {
        name: _get_sorted_report(bundle, report).select("vessel_name", *columns.split())
        for name, (report, _, columns) in DETAIL_SECTIONS.items()
        if name in names
    }
    if "summary" not in names:
        return details
    contributions = headlines.compute_metric_contributions(
        bundle["kpi"], bundle["voyages"], bundle["crew"], settings
    )
    metrics = headlines.build_scorecard(contributions).where(
        F.col("metric").isin(*SUMMARY_METRICS)
    )
    return {"summary": metrics.selectExpr("metric AS item", "value"), **details}


def build_printed_sections(
    bundle: Mapping[str, DataFrame], names: Collection[str] = tuple(DETAIL_SECTIONS)
) -> dict[str, DataFrame]:
    """Format the requested detail sections as text in `PRINTED_COLUMNS`. Unused cells are null."""
    _validate_section_names(names, DETAIL_SECTIONS)

    def format_section(name: str) -> DataFrame:
        report, key, columns = DETAIL_SECTIONS[name]
        key_id, key_rest, *_ = *map(F.col, key.split()), F.lit("")
        cells = [
            text.format_plain_cell(_format_column(name, c))
            for c in ("vessel_name", *columns.split())
        ]
        values = chain([F.lit(name), key_id, key_rest], cells, repeat(F.lit(None)))
        return _get_sorted_report(bundle, report).select(
            [
                value.cast("string").alias(column)
                for column, value in zip(PRINTED_COLUMNS, values)
            ]
        )

    return {name: format_section(name) for name in DETAIL_SECTIONS if name in names}


def write_export(
    spark: SparkSession,
    datasets: Mapping[str, DataFrame],
    target: str,
    file_format: str = "csv",
) -> dict[str, DataFrame]:
    """Write one directory per non-empty dataset and return those datasets read back from storage.

    The export is written as a new version under `target` and supersedes the previous one once
    committed; use `get_latest_export_path` to locate it. Reading a directory's files in filename
    order preserves the row order.
    """
    version = next_version(Folder(spark, target))
    options = FORMAT_OPTIONS[file_format]

    def write_dataset(name: str) -> DataFrame | None:
        df, path = datasets[name], (version / name).path
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.save(
            path, file_format, **options
        )
        if not observation.get["rows"]:
            (version / name).remove()
            return None
        return spark.read.load(
            path, file_format, df.schema, **options, **_KEEP_EMPTY_STRING_OPTIONS
        )

    exported = map_parallel(spark, write_dataset, datasets)
    commit(version)
    return {name: df for name, df in exported.items() if df is not None}


def get_latest_export_path(spark: SparkSession, target: str) -> str | None:
    """Return the path of the latest committed export under `target`, or None if there is none."""
    latest_commit = get_latest_commit(Folder(spark, target))
    return latest_commit[0].path if latest_commit else None


def build_manifest(spark: SparkSession, exported: Mapping[str, DataFrame]) -> DataFrame:
    """Build the export manifest: the summary metrics and the row count of each other section."""
    entries = [
        empty_frame(spark, {"section": "string", "item": "string", "value": "bigint"})
    ]
    for name, df in exported.items():
        row_count_df = df.selectExpr("'rows' AS item", "count(*) AS value")
        items = df if name == "summary" else row_count_df
        entries.append(items.withColumn("section", F.lit(name)))
    return union_all(entries)


def format_certificates(certificates: DataFrame) -> DataFrame:
    """Format the certificates report as text cells for the printed report."""
    return _format_report_rows(
        certificates,
        section="certificates",
        row_id="cert_id",
        subject="cert_name",
        start=F.date_format("issued_at", text.DATE_PATTERN),
        end=F.date_format("expires_at", text.DATE_PATTERN),
        days="days_until_expiry",
    )


def format_voyages(voyages: DataFrame) -> DataFrame:
    """Format the voyages report as text cells for the printed report."""
    return _format_report_rows(
        voyages,
        section="voyages",
        row_id="voyage_id",
        subject="arrival_port",
        start=F.date_format("departure_date", text.TIME_PATTERN),
        end=F.coalesce(
            F.date_format("arrival_date", text.TIME_PATTERN),
            F.lit(text.IN_PROGRESS_LABEL),
        ),
        days="duration_days",
    )


def _validate_section_names(
    names: Collection[str], valid_names: Collection[str]
) -> None:
    if unknown := sorted(set(names) - set(valid_names)):
        raise ValueError(
            f"unknown sections {unknown}; choose from {', '.join(valid_names)}"
        )


def _get_sorted_report(bundle: Mapping[str, DataFrame], report: str) -> DataFrame:
    # Exports sort certificates by days until expiry, matching the certificate alerts.
    return reports.sort_report(
        "cert_alerts" if report == "certs" else report, bundle[report]
    )


def _format_column(section: str, column: str) -> Column:
    value = F.col(column)
    if column in ("days_until_expiry", "days_left", "duration_days"):
        return text.format_days(value)
    if column in ("rest_hours_actual", "deficit_hours"):
        return text.format_hours(value)
    if column == "departure_date":
        return F.date_format(value, text.SHORT_TIME_PATTERN)
    if column == "arrival_date":
        return F.coalesce(
            F.date_format(value, text.SHORT_TIME_PATTERN), F.lit(text.IN_PROGRESS_LABEL)
        )
    if (section, column) == ("maintenance", "status"):
        return F.upper(value)
    return value.cast("string")


def _format_report_rows(
    df: DataFrame,
    section: str,
    row_id: str,
    subject: str,
    start: Column,
    end: Column,
    days: str,
) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.col(row_id).alias("row_id"),
        text.truncate_cell(F.col("vessel_name")).alias("vessel_text"),
        text.truncate_cell(F.col(subject)).alias("subject_text"),
        text.format_status_label(F.col("status")).alias("status_text"),
        start.alias("start_text"),
        end.alias("end_text"),
        text.format_days(F.col(days)).alias("days_text"),
    ).fillna(text.NULL_PLACEHOLDER)
