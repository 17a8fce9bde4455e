"""Test query entry points on the sample tables against their expected schemas and reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from keelwatch.llm import queries
from keelwatch.queries.cross_check import build_sql_statements
from tests.comparison import assert_same_rows
from tests.side_by_side import run_concurrently

SQL = build_sql_statements(queries.SQL_FOLDER)
# Expected output columns after `doc_id` for each query. Columns without a type are BIGINT.
COLUMNS = {
    "jaccard_join": "n_shingles component_id",
    "line_dedup": "source:string n_lines n_removed kept_text:string",
    "sequence_packing": "start length ids_crc32 doc_tokens sequence_id offset",
    "substring_dedup": "n_words n_removed kept_sha256:string",
    "suffix_array_dedup": "n_bytes n_removed n_spans kept_sha256:string",
    "license_scan": (
        "n_words n_base first_word last_word base_labels:string labels:string score:double"
    ),
    "benchmark_decontamination": (
        "n_words n_hit n_items items_sha256:string contaminated:boolean n_near_items"
    ),
    "best_fit_sharding": "size text_crc32 law:string shard:int slot grown_shard:int",
    "lm_scoring": "n_tokens n_unknown target_entropy:double background_entropy:double score:double",
    "quality_rules": (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words "
        "base_failed:boolean kept:boolean log_ratio:double"
    ),
    "tokenizer_alignment": "n_a n_b n_groups n_links n_best count_sum groups_sha256:string",
    "simhash_dedup": "fingerprint:string component_id",
}


@pytest.fixture(scope="module")
def results(request, spark, sample_folder):
    def run_query(name, _):
        result_df = getattr(queries, name)(spark, sample_folder)
        return result_df.dtypes, result_df.toArrow()

    yield from run_concurrently(request, run_query)


@pytest.mark.parametrize(("name", "data"), [(name, "sample") for name in COLUMNS])
def test_query_covers_all_documents_and_matches_schema_and_reference_sql(
    results, sample_folder, name, data
):
    dtypes, actual = results[name, data].result()
    actual_columns = [
        f"{column}:{dtype}".removesuffix(":bigint") for column, dtype in dtypes
    ]
    assert actual_columns == ["doc_id", *COLUMNS[name].split()]

    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{sample_folder}/{table}.parquet").create_view(table)
    expected_ids = conn.sql("SELECT doc_id FROM documents").to_arrow_table()["doc_id"]
    assert set(actual["doc_id"].to_pylist()) == set(expected_ids.to_pylist())
    if name in SQL:
        assert_same_rows(actual, conn.sql(SQL[name]).to_arrow_table())


def test_vector_code_compression_matches_reference_sql(spark, sample_folder):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_folder}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(SQL["vector_code_compression"]).to_arrow_table()
    actual = queries.vector_code_compression(spark, sample_folder).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
