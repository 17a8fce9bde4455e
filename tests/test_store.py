"""Tests that store writes are atomic and overwrite only the specified partitions."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keelwatch import Layout, Store
from keelwatch.schema.tables import PeriodPartitioning, Table
from keelwatch.sources.folders import Folder
from keelwatch.sources.partitions import prune_by_keys
from keelwatch.sources.scratch import (
    cleanup_unreferenced,
    materialize,
    scratch_path,
    materialize_temporarily,
)

NOTES = Table(
    "notes",
    {"day": "date", "note": "string"},
    key=("day",),
    bookkeeping={},
    period=PeriodPartitioning("day", "yyyy-MM"),
)
LABELS = Table(
    "labels", {"id": "bigint", "label": "string"}, key=("id",), bookkeeping={}
)


def make_notes_df(spark, **month_by_note):
    days = [date(2026, month, 1) for month in month_by_note.values()]
    return spark.createDataFrame(pa.table({"day": days, "note": list(month_by_note)}))


def collect_notes(df):
    return sorted(row.note for row in df.collect())


def test_unwritten_table_is_empty(store):
    assert not store.exists(NOTES)
    assert store.read(NOTES).dtypes == list(NOTES.columns.items())
    assert collect_notes(store.read(NOTES)) == []


def test_writes_append_or_overwrite(spark, store):
    store.write(NOTES, make_notes_df(spark, a=1, b=2))
    first_version_df = store.read(NOTES)
    store.write(NOTES, make_notes_df(spark, c=2, d=3), replaces=[])
    assert collect_notes(store.read(NOTES, periods=["2026-02"])) == ["b", "c"]

    store.write(NOTES, make_notes_df(spark, e=2, f=1), replaces=["2026-02", "2026-03"])
    assert collect_notes(store.read(NOTES)) == ["a", "e", "f"]
    assert store.periods(NOTES) == ["2026-01", "2026-02"]

    store.write(NOTES, make_notes_df(spark, g=5))
    assert collect_notes(store.read(NOTES)) == ["g"]
    assert collect_notes(first_version_df) == ["a", "b"]


def test_compaction_preserves_rows_and_supersedes_appends(spark, store):
    store.write(NOTES, make_notes_df(spark, a=1, b=2), replaces=[])
    store.write(NOTES, make_notes_df(spark, c=2), replaces=[])
    assert store.superseded(NOTES) == []
    store.compact(NOTES)
    assert collect_notes(store.read(NOTES)) == ["a", "b", "c"]
    assert len(store.read(NOTES).inputFiles()) == 2
    assert [path[-2:] for path in store.superseded(NOTES)] == ["02"]
    store.compact(NOTES)
    assert len(list(Path(store.root.path, NOTES.name).iterdir())) == 3


def test_table_open_cost_is_independent_of_version_count(spark, store, monkeypatch):
    store.write(NOTES, make_notes_df(spark, a=1))
    first_version_dir = Path(store.root.path, NOTES.name, "v00000001")
    calls, resolve = [], Folder._resolve
    monkeypatch.setattr(
        Folder, "_resolve", lambda *args: calls.append(args) or resolve(*args)
    )

    def count_resolve_calls(version_count):
        for version in range(2, version_count + 1):
            version_dir = first_version_dir.with_name(f"v{version:08d}")
            version_dir.mkdir(exist_ok=True)
            shutil.copy(first_version_dir / "_COMMITTED", version_dir)
        calls.clear()
        assert collect_notes(store.read(NOTES)) == ["a"]
        return len(calls)

    assert count_resolve_calls(10) == count_resolve_calls(1000) == 2
    assert len(store.superseded(NOTES)) == 998


def test_buckets_split_on_rewrite_without_breaking_key_lookups(spark, store):
    def make_labels_df(ids, label_expr):
        return spark.range(ids.start, ids.stop).selectExpr(
            "id", f"{label_expr} AS label"
        )

    def upsert_label(label_id):
        update_df = make_labels_df(range(label_id, label_id + 1), "'new'")
        affected = prune_by_keys(fine_store.open(LABELS).partitions, LABELS, update_df)
        unchanged_df = fine_store.read(LABELS, partitions=affected).where(
            F.col("id") != label_id
        )
        fine_store.write(LABELS, unchanged_df.union(update_df), replaces=affected)
        return [partition.buckets for partition in affected]

    def get_bucket_counts():
        return Counter(
            partition.buckets for partition in fine_store.open(LABELS).partitions
        )

    coarse_store, fine_store = (
        Store(spark, store.root.path, Layout(size)) for size in (100_000, 30_000)
    )
    coarse_store.write(
        LABELS, make_labels_df(range(5000), "md5(string(id))"), period_bytes=200_000
    )
    assert (upsert_label(7), upsert_label(7)) == ([2], [8])
    assert get_bucket_counts() == {2: 1, 8: 4}
    fine_store.compact(LABELS)
    assert get_bucket_counts() == {8: 8}
    assert fine_store.read(LABELS).selectExpr(
        "count(*)", "count_if(label = 'new')"
    ).first() == (5000, 1)


def test_earlier_version_can_be_reopened_with_its_metadata(spark, store):
    store.write(NOTES, make_notes_df(spark, a=1), note={"by": "first"})
    store.annotate(NOTES, {"by": "second"})
    store.write(NOTES, make_notes_df(spark, b=1))
    second_version = store.reopen(NOTES, 2)
    assert second_version.note == {"by": "second"} and store.open(NOTES).note == {}
    assert collect_notes(store.read(NOTES, partitions=second_version.partitions)) == [
        "a"
    ]


def test_failed_write_is_not_visible_to_readers(spark, store):
    store.write(NOTES, make_notes_df(spark, a=1))
    note = F.when(F.col("id") == 3, F.raise_error("made-up task failure")).otherwise(
        "x"
    )
    failing_df = spark.range(4).select(
        F.lit(date(2026, 1, 1)).alias("day"), note.alias("note")
    )
    with pytest.raises(PySparkException):
        store.write(NOTES, failing_df)
    assert collect_notes(store.read(NOTES)) == ["a"]

    store.write(NOTES, make_notes_df(spark, b=1), replaces=[])
    assert collect_notes(store.read(NOTES)) == ["a", "b"]


def files_exist(df):
    return {Path(urlparse(uri).path).exists() for uri in df.inputFiles()}


def test_temporary_materialization_deletes_only_its_own_files(spark):
    persistent_df = materialize(make_notes_df(spark, a=1), "notes")
    with materialize_temporarily(persistent_df, "notes") as temporary_df:
        assert collect_notes(temporary_df) == ["a"]
    assert (files_exist(persistent_df), files_exist(temporary_df)) == ({True}, {False})


def test_cleanup_keeps_input_and_result_files_but_only_input_on_failure(spark):
    staged_dfs = []

    @cleanup_unreferenced
    def job(df, transform):
        staged_dfs.append(materialize(df, "first"))
        staged_dfs.extend(
            [
                materialize(staged_dfs[-1], "second"),
                materialize(staged_dfs[-1], "third"),
            ]
        )
        return transform(staged_dfs[-2])

    input_df = materialize(make_notes_df(spark, a=1), "notes")
    assert collect_notes(job(input_df, lambda df: df.distinct())) == ["a"]
    with pytest.raises(PySparkException):
        job(input_df, lambda df: df.select("absent"))
    assert [df for df in (input_df, *staged_dfs) if files_exist(df) == {True}] == [
        input_df,
        staged_dfs[1],
    ]


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_path(session, "edges").startswith(
        "hdfs:///shared/keelwatch-app/edges-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_cluster_session({}), "edges")
