"""Tests for report sort order, vessel filtering, SQL views and exports."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pytest

from keelwatch.plans import export, headlines, kpi, reports, views
from keelwatch.queries import dashboard
from keelwatch.schema.tables import KPI_MEASURES


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (dashboard.report_certificates, "expires_at", False),
        (dashboard.report_certificate_alerts, "days_until_expiry", False),
        (dashboard.report_open_jobs, "due_date", False),
        (dashboard.report_open_qhse, "due_date", False),
        (dashboard.report_low_stock, "quantity", False),
        (dashboard.report_crew_contracts, "contract_end", False),
        (dashboard.running_hours_series, "recorded_at", False),
        (dashboard.report_running_hours, "recorded_at", True),
        (dashboard.report_rest_violations, "period_date", True),
        (dashboard.report_voyages, "departure_date", True),
        (dashboard.certificate_status_counts, "certificates", True),
        (dashboard.rest_deficit_by_crew, "total_deficit", True),
        (dashboard.rest_violation_ranking, "violations", True),
    ],
)
def test_sort_order_treats_null_as_largest(
    spark, messy_folder, query, column, descending
):
    values = query(spark, messy_folder).toArrow()[column].to_pylist()
    assert values == sorted(
        values, key=lambda value: (value is None, value), reverse=descending
    )


def build_bundle(store, settings, vessel_name=None):
    return reports.bundle(store, kpi.read_snapshot(store), settings, vessel_name)


def test_vessel_name_filters_every_result_set(small_store, settings):
    index_df = reports.index(
        build_bundle(small_store, settings, "Bittern"), ["vessel_name"]
    )
    names = ("certs", "crew", "hours", "kpi", "voyages")
    assert sorted(index_df.collect()) == [(name, "Bittern", 1) for name in names]


def test_scorecard_values_and_alerts_for_small_fleet(small_store, settings):
    bundle = build_bundle(small_store, settings)
    contributions_df = headlines.compute_metric_contributions(
        bundle["kpi"], bundle["voyages"], bundle["crew"], settings
    )
    cards = headlines.build_scorecard(contributions_df).collect()
    assert [card.value_text for card in cards] == [
        "1 404",
        "1",
        "2",
        "2",
        "1",
        "2",
        "3",
        "1",
        "1",
    ]
    assert [card.card_no for card in cards if not card.alert] == [1, 7, 8]


def test_snapshot_views_are_sorted(spark):
    vessels = [("v1", None, 1), ("v2", "b", 3), ("v3", "B", 2), ("v4", "a", 3)]
    rows = [
        {
            "vessel_id": vessel_id,
            "vessel_name": name,
            **dict.fromkeys(KPI_MEASURES, value),
        }
        for vessel_id, name, value in vessels
    ]
    kpi_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    assert [row.vessel_name for row in headlines.build_overview(kpi_df).collect()] == [
        "B",
        "a",
        "b",
        None,
    ]
    assert [
        row[0] for row in headlines.build_engine_hours_report(kpi_df).collect()
    ] == ["v2", "v4", "v3", "v1"]
    assert [
        row.risk_rank for row in headlines.rank_vessels_by_risk(kpi_df).collect()
    ] == [1, 1, 3, 4]
    assert [
        row.vessel_id for row in headlines.get_top_risk_vessels(kpi_df, 1).collect()
    ] == ["v2"]


def test_stored_tables_are_queryable_as_sql_views(spark, small_store, settings):
    views.register_views(small_store, settings)
    result_df = spark.sql("""
        SELECT (SELECT count(DISTINCT snapshot_id) FROM running_hours_snapshots),
               (SELECT count(*) FROM rest_hours_violations NATURAL JOIN crew_members),
               (SELECT min(days_left_live) FROM v_certificates_live),
               (SELECT max(name) FROM mv_kpi_vessel_daily JOIN vessels USING (vessel_id))
        """)
    assert result_df.first() == (4, 2, -20, "Bittern")


@pytest.mark.parametrize("file_format", export.FORMAT_OPTIONS)
def test_export_round_trips_special_characters(spark, tmp_path, file_format):
    texts = [
        'a,"b"',
        "two\nlines",
        "cr\r\nlf\r",
        " padded ",
        "",
        None,
        "back\\",
        "é船🚢",
        "#x",
    ]
    timestamp = datetime(2026, 5, 1, 8, 0, 0, 123456, timezone.utc)
    columns = {
        "text": texts,
        "number": range(len(texts)),
        "moment": [timestamp] * len(texts),
    }
    df = spark.createDataFrame(pa.table(columns))
    written = export.write_export(spark, {"notes": df}, str(tmp_path), file_format)
    assert written["notes"].orderBy("number").collect() == df.collect()


def test_new_export_replaces_previous_and_omits_empty_sections(
    spark, small_store, settings, tmp_path
):
    def export_sections(vessel_name, names):
        sections = export.build_sections(
            build_bundle(small_store, settings, vessel_name), settings, names
        )
        export.write_export(spark, sections, str(tmp_path))
        folder = Path(export.get_latest_export_path(spark, str(tmp_path)))
        return {entry.name for entry in folder.iterdir() if entry.is_dir()}

    assert export_sections(None, export.SECTIONS) == set(export.SECTIONS)
    assert export_sections("Bittern", ["stock", "voyages"]) == {"voyages"}
    with pytest.raises(ValueError, match="unknown sections"):
        export_sections(None, ["cargo"])
