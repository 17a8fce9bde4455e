"""Test that operators delete every intermediate table their result does not depend on."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keelwatch.llm import queries
from keelwatch.sources.scratch import scratch_path
from tests.llm.corpus import generate_prose

ROWS = 6
EXPECTED_SCRATCH_TABLES = {
    "jaccard_join": ["shingle-members", "shingle-sets"],
    "benchmark_decontamination": ["benchmark-windows", "matches", "postings"],
    "best_fit_sharding": ["shards"],
    "vector_code_compression": ["codes"],
    "simhash_dedup": ["distinct-fingerprints", "edges", "fingerprints"],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    ids = list(range(ROWS))
    texts = [
        generate_prose(random.Random(doc_id // 2), 300) + str(doc_id) for doc_id in ids
    ]
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "benchmark": {"item_id": [1], "text": [texts[0][:200]]},
        "embeddings": {
            "vec_id": ids,
            "label": ids,
            "embedding": [[vec_id / 8] * 8 for vec_id in ids],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_SCRATCH_TABLES)
def test_retains_only_scratch_tables_needed_by_result(spark, folder, name):
    scratch_dir = Path(urlparse(scratch_path(spark, "any")).path).parent
    existing_paths = set(scratch_dir.glob("*"))
    assert len(getattr(queries, name)(spark, folder).collect()) == ROWS
    remaining_tables = [
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.glob("*")) - existing_paths
    ]
    assert sorted(remaining_tables) == EXPECTED_SCRATCH_TABLES[name]
