"""Test sharding against an item-by-item best-fit-decreasing reference implementation."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from hypothesis import example, given, settings
from hypothesis import strategies as st

from keelwatch.llm import best_fit
from keelwatch.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import to_multiset, make_corpus_df, make_edge_case_corpus

SIZES = st.lists(st.integers(1, 25), max_size=80)


def reference_shard_assignment(sizes, capacity):
    """Return each item's shard, in descending size order, and the total load of each shard."""
    shards, loads = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            shard for shard, load in enumerate(loads) if load + size <= capacity
        ]
        shards.append(max(candidates, key=loads.__getitem__, default=len(loads)))
        loads += [] if candidates else [0]
        loads[shards[-1]] += size
    return shards, loads


def size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def collect_shard_loads(sharded_df):
    return [
        load
        for _, load in sharded_df.groupBy("shard")
        .sum("size")
        .orderBy("shard")
        .collect()
    ]


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 60))
def test_pack_best_fit_matches_reference(sizes, capacity):
    runs = best_fit.pack_best_fit(size_histogram(sizes), capacity)
    shards = [run.shard for run in runs for _ in range(run.first, run.end)]
    assert shards == reference_shard_assignment(sizes, capacity)[0]


@settings(deadline=None, database=None, max_examples=500)
@given(
    SIZES | st.lists(st.sampled_from([10, 11, 400]), max_size=120), st.integers(1, 9)
)
@example([10] * 17, 8)
@example([10] * 100, 8)
def test_fixed_shard_count_balances_loads_within_one_group(sizes, n_shards):
    histogram = size_histogram(sizes)
    shards = [[] for _ in range(n_shards)]
    capacity = best_fit.compute_balanced_capacity(histogram, n_shards)
    for run in best_fit.pack_best_fit(histogram, capacity, n_shards):
        shards[run.shard] += sorted(sizes, reverse=True)[run.first : run.end]
    assert sorted(sum(shards, [])) == sorted(sizes)
    assert sum(map(bool, shards)) == min(n_shards, len(sizes))
    regular_shards = [
        shard for shard in shards if len(shard) != 1 or shard[0] <= capacity
    ]
    loads = list(map(sum, regular_shards))
    max_size = max(sum(regular_shards, []), default=0)
    assert max(loads, default=0) - min(loads, default=0) <= max_size <= capacity


def test_equal_sized_groups_leave_no_shard_empty(spark):
    rows = [(i, f"{i % 17:09}") for i in range(170)]
    assert sorted(
        collect_shard_loads(assign_shards(make_corpus_df(spark, rows), n_shards=8))
    ) == [200] * 7 + [300]


def test_fixed_capacity_packs_groups_and_assigns_contiguous_slots(spark):
    rows = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_corpus(5)
    ]
    sharded_df = assign_shards(
        make_corpus_df(spark, make_edge_case_corpus(5)), capacity=9000
    )
    assert to_multiset(sharded_df, "doc_id", "size", "text_crc32") == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in rows
    )
    text_counts = Counter(text for _, text in rows)
    assert len(to_multiset(sharded_df, "text_crc32", "shard")) == len(text_counts)
    sizes = [count * (len(text) + 1) for text, count in text_counts.items()]
    assert collect_shard_loads(sharded_df) == reference_shard_assignment(sizes, 9000)[1]

    slots_by_shard = defaultdict(list)
    for row in sharded_df.orderBy("slot").collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_hot_group_gets_dedicated_shard_and_others_are_balanced(spark):
    texts = [*["copy " * 20] * 400, *[f"{i}" + "x" * i for i in range(400)]]
    hot_load, *other_loads = collect_shard_loads(
        assign_shards(make_corpus_df(spark, list(enumerate(texts))), n_shards=8)
    )
    assert hot_load == 400 * 101
    assert len(other_loads) == 7 and max(other_loads) - min(other_loads) < 20


def test_write_shards_preserves_rows_and_colocates_groups(spark, tmp_path):
    rows = [(i, "x" * i) for i in range(40)]
    docs_df = make_corpus_df(
        spark, rows, source=[f"s{i % 7}" if i else None for i in range(40)]
    )
    write_shards(docs_df, str(tmp_path / "shards"), capacity=300, group="source")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.drop("shard")) == to_multiset(docs_df)
    assert len(to_multiset(written_df, "source", "shard")) == 8
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(make_corpus_df(spark, []), n_shards=8).collect() == []
