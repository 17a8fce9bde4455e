"""Test product quantization against brute-force k-means using exact Python integers."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelwatch.llm import pivots, queries
from keelwatch.llm.vector_codes import compress_vectors
from tests.llm.corpus import CLASHING_COLUMNS, to_multiset

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_vectors_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = [
        F.lit("other").alias(name)
        for name in (*CLASHING_COLUMNS, "point", "code", "error")
    ]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def reference_nearest(point, centroids):
    """Return the squared distance to the nearest centroid and that centroid's index."""
    squared_distances = [
        sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in centroids
    ]
    return min(zip(squared_distances, range(len(centroids))))


def reference_training(points, n_centroids, n_iterations):
    centroids = points[:n_centroids]
    for _ in range(n_iterations):
        assignments = [reference_nearest(point, centroids)[1] for point in points]
        for cluster in set(assignments):
            members = [
                point
                for point, assigned in zip(points, assignments)
                if assigned == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids


def test_query_matches_brute_force_on_edge_cases(spark, tmp_path):
    rng = random.Random(11)
    grid_vectors = [[rng.randint(-2, 2) / 4096 for _ in range(16)] for _ in range(150)]
    gaussian_vectors = np.float32(
        [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(150)]
    ).tolist()
    vectors = [*grid_vectors, *gaussian_vectors, *[gaussian_vectors[0]] * 100]
    valid_rows = [
        (rng.randrange(-9, 300), vector, rng.choice([1, 2, None])) for vector in vectors
    ]
    valid_rows += [
        (-20, gaussian_vectors[1], 1),
        (-20, gaussian_vectors[1], 1),
        (None, gaussian_vectors[2], None),
        (2**63 - 1, gaussian_vectors[3], 3),
    ]
    invalid_vectors = [
        None,
        *(
            [value, *gaussian_vectors[4][1:]]
            for value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows = [*valid_rows, *[(-100, vector, 1) for vector in invalid_vectors]]
    make_vectors_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))

    scaled_rows = [
        (vec_id, [math.floor(4096 * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    ]
    scaled_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    subspaces = [
        [vector[2 * i : 2 * i + 2] for _, vector, _ in scaled_rows] for i in range(8)
    ]
    codebooks = [reference_training(points, 16, 6) for points in subspaces]
    encodings = list(
        zip(
            *(
                [reference_nearest(p, codebook) for p in points]
                for points, codebook in zip(subspaces, codebooks)
            )
        )
    )
    errors = [sum(error for error, _ in encoding) for encoding in encodings]
    error_by_label = Counter()
    for (_, _, label), error in zip(scaled_rows, errors):
        error_by_label[label] += error
    digest = sha256(",".join(map(str, np.ravel(codebooks))).encode()).hexdigest()
    assert to_multiset(
        queries.vector_code_compression(spark, str(tmp_path))
    ) == Counter(
        (
            vec_id,
            bytes(index for _, index in encoding).hex(),
            error,
            error_by_label[label],
            digest,
        )
        for (vec_id, _, label), encoding, error in zip(scaled_rows, encodings, errors)
    )


@settings(deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([2, 50, 2**27]),
    st.integers(1, 4),
    st.booleans(),
)
def test_pruning_preserves_nearest_centroid(seed, spread, n_dims, far_pivots):
    points, centroids, pivot_points = np.random.default_rng(seed).integers(
        -spread, spread, (3, 20, n_dims)
    )
    pivot_points = pivot_points[:3] + far_pivots * 2**28
    result = pivots.find_nearest(
        points,
        pivots.compute_pivot_distances(points, pivot_points),
        centroids,
        pivot_points,
    )
    expected = [
        reference_nearest(point, centroids.tolist()) for point in points.tolist()
    ]
    assert list(zip(result.errors.tolist(), result.entries.tolist())) == expected


def test_pruning_skips_most_distance_evaluations_for_clustered_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-2000, 2000, (16, 8))
    points = centroids[rng.integers(0, 16, 1000)] + rng.integers(-200, 200, (1000, 8))
    pivot_points = pivots.select_pivots(centroids, 6)
    result = pivots.find_nearest(
        points,
        pivots.compute_pivot_distances(points, pivot_points),
        centroids,
        pivot_points,
    )
    assert result.evaluations < 2 * len(points)


def test_small_input_decodes_exactly_and_malformed_vectors_get_no_code(spark):
    vectors = [[0.5, -0.25, 1.0], [0.0, 2.0, -3.0], [], [1.0], [1e30, 0.0, 0.0]]
    compressed = compress_vectors(make_vectors_df(spark, enumerate(vectors)), n_parts=2)
    decoded_df = compressed.codes.select("row.vec_id", compressed.decode(), "error")
    assert compressed.codebooks.shape == (2, 2, 2)
    assert sorted(decoded_df.collect()) == [
        *[(vec_id, [*vectors[vec_id], 0.0], 0) for vec_id in (0, 1)],
        *[(vec_id, None, None) for vec_id in (2, 3, 4)],
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_query_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    make_vectors_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.vector_code_compression(spark, str(tmp_path)).collect() == []
