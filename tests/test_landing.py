"""Tests for partition pruning in a landing zone partitioned by fetch day."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from keelwatch import Landing, Mode
from keelwatch.cli import main
from keelwatch.plans import schedule
from keelwatch.schema import feeds, tables
from keelwatch.sources import landing as landings
from tests.small_fleet import NOW, record


def days_opened(df):
    return {
        path.split("/")[-2].removeprefix("fetch_day=2026-") for path in df.inputFiles()
    }


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_nightly_load_prunes_earlier_partitions(land, store, tmp_path, file_format):
    landing_dir = tmp_path / "landing"
    fetch_context = {"fetched_at": NOW + timedelta(microseconds=7)}
    for batch in (
        [record(id="A", days_ago=2), record(id="B")],
        [record(id="C", context=fetch_context)],
    ):
        df = land(raw_vessels=batch).read(feeds.VESSELS)
        landings.append_to_landing(
            df, feeds.VESSELS.name, str(landing_dir), file_format
        )
    # Deliberately corrupt the earlier partition's file so that the load fails if it is read.
    (earlier_file,) = landing_dir.glob(f"*/fetch_day=2026-05-28/*.{file_format}")
    earlier_file.write_bytes(b"x" * earlier_file.stat().st_size)

    load_args = [
        "load",
        "--entity",
        "vessels",
        "--store",
        store.root.path,
        "--now",
        NOW.isoformat(),
    ]
    load_args += ["--landing", str(landing_dir), "--landing-format", file_format]
    assert main(load_args) == 0
    stored_rows = sorted(store.read(tables.VESSELS).collect())
    assert [(row.vessel_id, row.synced_at.microsecond) for row in stored_rows] == [
        ("B", 0),
        ("C", 7),
    ]
    assert main([*load_args, "--mode", "full", "--dry-run"]) == 1


def test_each_run_type_reads_matching_partitions_and_unpartitioned_files(
    spark, settings, tmp_path
):
    def make_json_line(seq, fetch_time):
        return (
            json.dumps(
                {"seq": seq, "fetched_at": f"2026-{fetch_time}", "payload": "{}"}
            )
            + "\n"
        )

    source_dir = tmp_path / "delivery"
    landing_dir = tmp_path / "landing"
    source_dir.mkdir()
    boundary_lines = make_json_line(1, "05-29T23:59:59") + make_json_line(
        2, "05-30T00:00:00"
    )
    for feed_name in ("raw_vessels", "raw_running_hours", "raw_responses"):
        (source_dir / f"{feed_name}.json").write_text(boundary_lines)
    assert (
        main(
            [
                "land",
                str(source_dir),
                "--landing",
                str(landing_dir),
                "--landing-format",
                "json",
            ]
        )
        == 0
    )

    landing = Landing.open(spark, str(landing_dir), "json")
    catch_up_landing = schedule.scope_landing(landing, settings, Mode.CATCH_UP)
    assert days_opened(catch_up_landing.read(feeds.VESSELS)) == {"05-30"}
    assert days_opened(catch_up_landing.read(feeds.RUNNING_HOURS)) == {"05-29", "05-30"}
    assert days_opened(
        landing.fetched_before(settings.midnight()).read(feeds.VESSELS)
    ) == {"05-29"}
    responses_df = landings.read_responses(
        spark, str(landing_dir), "json", settings.today
    )
    assert days_opened(responses_df) == {"05-30"}
    non_utc_cutoff = datetime(2026, 5, 30, 1, tzinfo=timezone(timedelta(hours=2)))
    assert landing.fetched_since(non_utc_cutoff).read(feeds.VESSELS).count() == 2
    assert (
        landing.fetched_since(settings.midnight(1)).fields(feeds.VESSELS).count() == 0
    )

    (landing_dir / "raw_vessels.json" / "unfiled.json").write_text(
        make_json_line(3, "05-30") + make_json_line(4, "05-01")
    )
    nightly_landing = Landing.open(spark, str(landing_dir), "json").fetched_since(
        settings.midnight()
    )
    assert sorted(row.seq for row in nightly_landing.read(feeds.VESSELS).collect()) == [
        2,
        3,
    ]


def test_landing_summary_counts_unpartitioned_rows_as_misfiled(land):
    (summary,) = landings.summarize_landing(
        land(raw_vessels=[record(id="A"), record(id="B")])
    ).collect()
    assert (summary.feed, summary.landed_rows, summary.misfiled) == (
        "raw_vessels",
        2,
        2,
    )


def test_filtered_landing_reuses_parsed_feed(land, settings):
    landing = land(raw_vessels=[record(id="A", days_ago=1), record(id="B")])
    landing.parse_once(feeds.VESSELS)
    time_filters = {"A": landing.fetched_before, "B": landing.fetched_since}
    for vessel_id, time_filter in time_filters.items():
        df = time_filter(settings.midnight()).fields(feeds.VESSELS)
        assert [row.vessel_id for row in df.collect()] == [vessel_id]
        assert set(df.inputFiles()).isdisjoint(landing.read(feeds.VESSELS).inputFiles())
