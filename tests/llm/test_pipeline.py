"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from keelwatch.llm.frames import stage
from keelwatch.llm.queries import read_table
from keelwatch.llm.tokens import read_tokenizer
from keelwatch.sources.scratch import scratch_path
from tests.llm.corpus import (
    to_multiset,
    apply_random_edits,
    make_corpus_df,
    generate_prose,
)

_RNG = random.Random(11)
CLEAN_DOCS = {
    doc_id: generate_prose(_RNG, 30_000 if doc_id == 9 else 150).strip()
    for doc_id in range(40)
}
FOOTER, QUESTION, UNNAMED = (
    " ".join(generate_prose(_RNG, 25).split()) for _ in range(3)
)
JUNK_DOCS = {
    100: " ".join(word + "###" for word in CLEAN_DOCS[0].split()),
    101: "short",
    102: None,
    103: "",
}
FOOTER_ONLY_DOCS = {110: FOOTER}
DUPLICATE_DOCS = {120: CLEAN_DOCS[1], 121: CLEAN_DOCS[20] + " and one more"}
CONTAMINATED_DOCS = {130: f"{generate_prose(_RNG, 90)} {QUESTION}"}
ROWS = [
    *[
        (doc_id, f"{text}\n{FOOTER}" if doc_id < 8 else text)
        for doc_id, text in CLEAN_DOCS.items()
    ],
    *{**JUNK_DOCS, **FOOTER_ONLY_DOCS, **DUPLICATE_DOCS, **CONTAMINATED_DOCS}.items(),
    (30, CLEAN_DOCS[30]),
    (None, UNNAMED),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_corpus_df(spark, ROWS, source=[None] * len(ROWS))
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels = {
        "doc_id": [*CLEAN_DOCS, None],
        "quality": [1] * 41,
        "toxic": [None, *[0] * 40],
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    benchmark_items = {"item_id": [1, None], "text": [QUESTION, None]}
    pq.write_table(pa.table(benchmark_items), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows_and_preserves_schema(spark, folder):
    docs_df = read_table(spark, folder, "documents")
    expected_drops = (
        JUNK_DOCS,
        FOOTER_ONLY_DOCS,
        [*DUPLICATE_DOCS, 30],
        CONTAMINATED_DOCS,
    )
    for (name, transform), dropped_ids in zip(corpus_pipeline.STAGES, expected_drops):
        filtered_df = stage(transform(spark, docs_df, folder), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert to_multiset(docs_df, "doc_id") - to_multiset(filtered_df, "doc_id") == {
            (doc_id,): 1 for doc_id in dropped_ids
        }
        docs_df = filtered_df
    expected = {**CLEAN_DOCS, None: UNNAMED}
    assert to_multiset(docs_df, "doc_id", "text", "n_chars") == {
        (doc_id, text, len(text)): 1 for doc_id, text in expected.items()
    }


def test_dedup_within_source_keeps_one_copy_with_body_intact(spark, folder):
    rng, rows, expected = random.Random(3), [], {}
    for source, (n_copies, n_edits) in enumerate([(5, 0), (5, 1), (500, 0), (500, 1)]):
        for original_id in range(1000 * source, 1000 * source + 50):
            expected[original_id] = "\n".join(
                " ".join(generate_prose(rng, 20).split()) for _ in range(8)
            )
            rows.append((original_id, f"{expected[original_id]}\n{FOOTER}"))
        bodies = (
            apply_random_edits(rng, expected[original_id], n_edits)
            for _ in range(n_copies - 1)
        )
        rows += [
            (copy_id, f"{body}\n{FOOTER}")
            for copy_id, body in enumerate(bodies, original_id + 1)
        ]
    rows += [rows[0]] * 4
    docs_df = make_corpus_df(
        spark, rows, source=[str(doc_id // 1000) for doc_id, _ in rows]
    )
    for name, transform in corpus_pipeline.STAGES[1:3]:
        docs_df = stage(transform(spark, docs_df, folder), name)
    assert to_multiset(docs_df, "doc_id", "text") == dict.fromkeys(expected.items(), 1)


def test_packed_output_decodes_to_clean_documents_and_intermediate_tables_are_deleted(
    spark, folder
):
    scratch_dir = Path(urlparse(scratch_path(spark, "any")).path).parent
    token_ids_by_doc = defaultdict(list)
    existing_paths = set(scratch_dir.glob("*"))
    for segment in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    decode = Tokenizer.from_str(read_tokenizer()).decode
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in token_ids_by_doc.items()
    } == {**CLEAN_DOCS, None: UNNAMED}
    (remaining_path,) = set(scratch_dir.glob("*")) - existing_paths
    assert remaining_path.name.startswith("sequence_packing")


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input_and_all_null_row(spark, folder, name, apply):
    assert apply(spark, make_corpus_df(spark, [], source=[]), folder).count() == 0
    result_df = apply(
        spark, make_corpus_df(spark, [(None, None)], source=[None]), folder
    )
    assert result_df.count() == (name != "quality_rules")
