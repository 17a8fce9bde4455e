"""Test the command-line interface and its settings."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from keelwatch import Settings, Store
from keelwatch.cli import main
from keelwatch.plans import export, kpi
from keelwatch.schema import tables
from tests.landing_files import write_feed
from tests.small_fleet import record
from tests.spark_options import options


def test_settings_are_read_from_spark_conf(spark):
    overrides = {
        "spark.keelwatch.now": "2026-01-01T01:00+02:00",
        "spark.keelwatch.delta_days": "3",
    }
    with options(spark, overrides):
        settings = Settings.from_conf(spark, datetime(2030, 1, 1))
    assert (settings.today.isoformat(), settings.delta_days) == ("2025-12-31", 3)


def test_load_command_reads_json_lines_and_reports_failure(spark, tmp_path, capsys):
    row = {
        "seq": 1,
        "fetched_at": "2026-05-30T03:00:00",
        "payload": {"id": 7, "Name": "Curlew"},
    }
    (tmp_path / "raw_vessels.json").write_text(json.dumps(row))
    store_args = ["--store", str(tmp_path / "store"), "--now", "2026-05-30T03:00"]
    load_args = [
        "load",
        "--landing",
        str(tmp_path),
        "--landing-format",
        "json",
        *store_args,
    ]

    assert main([*load_args, "--entity", "vessels"]) == 0
    assert (
        main(["sql", *store_args, "SELECT vessel_name FROM mv_kpi_vessel_daily"]) == 0
    )
    assert "Curlew" in capsys.readouterr().out
    assert main([*load_args, "--entity", "parts"]) == 1
    assert not Store(spark, tmp_path / "store").exists(tables.PARTS)


@pytest.mark.parametrize("command", ["reports", "direct-reports"])
def test_report_commands_export_all_nine_result_sets(
    spark, small_store, small_folder, tmp_path, command
):
    is_direct = command == "direct-reports"
    source_args = (
        ["--landing", small_folder] if is_direct else ["--store", small_store.root.path]
    )
    assert (
        main(
            [command, *source_args, "--to", str(tmp_path), "--now", "2026-05-30T03:00"]
        )
        == 0
    )
    export_dir = Path(export.get_latest_export_path(spark, str(tmp_path)))
    assert len({path.parent for path in export_dir.glob("*/*.csv")}) == 9


def test_vessel_command_exports_records_for_one_vessel(spark, small_store, tmp_path):
    output_args = ["--to", str(tmp_path), "--format", "json"]
    assert (
        main(["vessel", "B", "unknown", "--store", small_store.root.path, *output_args])
        == 0
    )
    files = sorted(
        Path(export.get_latest_export_path(spark, str(tmp_path))).glob("*/*.json")
    )
    rows = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [row["record_id"] for row in rows] == "c3 winch m3 j3 q3 winch B t2".split()


def test_maintenance_commands_preserve_kpis_of_consistent_store(
    own_store, small_folder, tmp_path
):
    expected = sorted(kpi.read_snapshot(own_store).collect())
    landing_args = ["--landing", small_folder]
    commands = [
        ["load", "--mode", "catch-up", "--entity", "running_hours", *landing_args],
        ["refresh", *landing_args],
        ["purge", *landing_args],
        ["retry"],
        ["compact"],
        ["correct-deltas"],
        ["publish"],
        ["backfill", "--days", "2", *landing_args],
        ["export", "--section", "summary", "--to", str(tmp_path / "export")],
        ["export", "--printed", "--section", "rest", "--to", str(tmp_path / "export")],
    ]
    for command in commands:
        assert (
            main(
                [*command, "--store", own_store.root.path, "--now", "2026-05-30T03:00"]
            )
            == 0
        )
        assert sorted(kpi.read_snapshot(own_store).collect()) == expected


def test_purge_aborts_without_source_listings_for_run_date(own_store, small_folder):
    path_args = ["--store", own_store.root.path, "--landing", small_folder]
    with pytest.raises(SystemExit, match="refusing"):
        main(["purge", *path_args, "--now", "2026-06-15"])
    assert own_store.read(tables.VESSELS).count() == 2


def test_stream_command_processes_available_files(store, tmp_path):
    input_path = tmp_path / "inbox" / "raw_vessels.parquet" / "monday" / "part.parquet"
    write_feed(input_path, "raw_vessels", [record(id="C", name="Curlew")])
    path_args = [
        "--landing",
        str(tmp_path / "inbox"),
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    assert main(["stream", "vessels", "--store", store.root.path, *path_args]) == 0
    assert [row.name for row in store.read(tables.VESSELS).collect()] == ["Curlew"]
