"""Compress vectors to a few bytes each using product quantization with exact integer arithmetic.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest
centroid in its subspace's codebook. Codebooks are trained on all vectors with Lloyd's algorithm.
Distances from each subvector to a few fixed `pivots` are materialized once and used to prune
centroids that cannot be nearest. Each iteration scans that table and shuffles one set of partial
sums per task. Only the codebooks, whose size is fixed by the parameters, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm import pivots
from keelwatch.llm.arrays import RaggedArray
from keelwatch.llm.frames import stage
from keelwatch.session import configure

_SUMS_SCHEMA = "place long, total long, members long"


@dataclass(frozen=True)
class CompressionResult:
    """The result of `compress_vectors`.

    Attributes:
        codes: One row per vector, with `row` (a struct of the `keep` columns), `code` (one byte per
            subvector) and `error` (squared reconstruction error, in scaled integer units).
        codebooks: Integer centroids, indexed by subspace, centroid and component.
        scale: The scale factor applied to vector components.
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def decode(self, code: Column | str = "code") -> Column:
        """Reconstruct a vector from its code, in the input's units and including padding."""
        hex_code = F.hex(code)

        def get_centroid(codebook: Column, subspace: Column) -> Column:
            return codebook[
                F.conv(F.substr(hex_code, 2 * subspace + 1, F.lit(2)), 16, 10).cast(
                    "int"
                )
            ]

        codebooks = F.from_json(
            F.lit(str(self.codebooks.tolist())), "array<array<array<long>>>"
        )
        return F.transform(
            F.flatten(F.transform(codebooks, get_centroid)), lambda x: x / self.scale
        )


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    rounds: int = 6,
    *,
    scale: int = 4096,
    n_pivots: int = 6,
    keep: Sequence[str] = ("vec_id",),
) -> CompressionResult:
    """Train codebooks on all (`vec_id`, `embedding`) rows and encode every vector.

    Each component `x` is scaled to `floor(scale * x)`. Codebooks are initialized from the vectors
    with the `n_entries` smallest ids, or from all vectors if there are fewer. Each iteration
    assigns every subvector to its nearest centroid, breaking ties by lowest index, and updates each
    centroid to the floor of its cluster mean. Centroids of empty clusters are unchanged. `n_pivots`
    only affects how many distances are evaluated.

    Rows whose vector is null or has a null or non-finite component are dropped. The dimension is
    the most common vector length, preferring the longer on a tie, and is zero-padded to a multiple
    of `n_parts`. Vectors that are empty, have a different length, or would overflow 64-bit
    distances are excluded from training and get a null code and error. Duplicate rows are each
    counted and encoded. Ties on id are broken by vector, and null ids sort last. Only the columns
    in `keep` are passed through. Empty input produces no rows and empty codebooks.
    """
    if min(n_parts, n_pivots, scale) < 1 or rounds < 0 or not 1 <= n_entries <= 256:
        raise ValueError(
            "give 1 to 256 entries, a positive scale, parts and pivots, and rounds"
        )
    configure(vectors.sparkSession)
    finite_df = vectors.select(
        F.struct(*keep).alias("row"), "vec_id", F.col("embedding").cast("array<double>")
    ).where("forall(embedding, x -> abs(x) < double('inf'))")
    scaled_df = finite_df.select(
        "row", "vec_id", _scale_to_integers(_infer_dimension(finite_df), n_parts, scale)
    )
    sorted_df = scaled_df.dropna(subset="point").orderBy(
        F.asc_nulls_last("vec_id"), "point"
    )
    seeds = [row.point for row in sorted_df.take(n_entries)]
    if not seeds:
        return CompressionResult(
            _with_null_code(scaled_df), np.zeros((n_parts, 0, 0), np.int64), scale
        )

    quantizer = _ProductQuantizer(
        np.reshape(seeds, (len(seeds), n_parts, -1)).swapaxes(0, 1), n_pivots
    )
    distance_udf = F.arrow_udf(quantizer.measure, "array<float>")
    points_df = stage(
        scaled_df.select("row", "point", distance_udf("point").alias("to_pivots")),
        "points",
    )
    valid_df = points_df.dropna(subset="point")
    for _ in range(rounds):
        partial_sums = valid_df.drop("row").mapInArrow(quantizer.sums, _SUMS_SCHEMA)
        total = F.sum(F.col("total").cast("decimal(38,0)"))
        quantizer.move_entries(
            partial_sums.groupBy("place").agg(total, F.sum("members")).collect()
        )
    invalid_df = _with_null_code(points_df.where("point IS NULL"))
    encoded_df = valid_df.mapInArrow(quantizer.encode, invalid_df.schema)
    return CompressionResult(
        encoded_df.unionByName(invalid_df), quantizer.codebooks, scale
    )


def _infer_dimension(df: DataFrame) -> int:
    length_counts = (
        df.groupBy(F.size("embedding").alias("length")).count().where("length > 0")
    )
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    return most_common.length if most_common else 1


def _scale_to_integers(dimension: int, n_parts: int, scale: int) -> Column:
    """Return the scaled, padded vector as `point`, or null if it cannot be encoded."""
    max_component = math.isqrt((2**63 - 1) // dimension) // 2 - 1
    in_range = F.forall("embedding", lambda x: F.abs(x) * scale <= max_component)
    padding = F.array_repeat(F.lit(0).cast("long"), -dimension % n_parts)
    point = F.concat(F.transform("embedding", lambda x: F.floor(x * scale)), padding)
    return F.when((F.size("embedding") == dimension) & in_range, point).alias("point")


def _with_null_code(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "row", "CAST(NULL AS BINARY) AS code", "CAST(NULL AS BIGINT) AS error"
    )


class _ProductQuantizer:
    """Holds the current codebooks and each subspace's pivots, which are fixed at initialization."""

    def __init__(self, codebooks: np.ndarray, n_pivots: int) -> None:
        self.codebooks = codebooks.copy()
        self._pivots = [
            pivots.select_pivots(centroids, n_pivots) for centroids in codebooks
        ]

    def measure(self, points: pa.Array) -> pa.Array:
        """Compute each subvector's distances to its pivots. A null point gets an empty list."""
        distances = np.hstack(
            list(map(pivots.compute_pivot_distances, self._parts(points), self._pivots))
        )
        valid_counts = np.cumsum(points.is_valid().to_numpy(zero_copy_only=False))
        return RaggedArray(
            distances.ravel(), np.append(0, valid_counts) * distances.shape[1]
        ).to_lists()

    def sums(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield this task's sum (`total`) and count (`members`) per flat codebook index (`place`)."""
        totals = np.zeros_like(self.codebooks)
        counts = np.zeros_like(self.codebooks)
        for batch in batches:
            for subspace, (subvectors, nearest) in enumerate(self._assign(batch)):
                np.add.at(totals[subspace], nearest.entries, subvectors)
                counts[subspace] += np.bincount(
                    nearest.entries, minlength=counts.shape[1]
                )[:, None]
        indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "place": indices,
                "total": totals.flat[indices],
                "members": counts.flat[indices],
            }
        )

    def move_entries(self, sums: Iterable[Sequence]) -> None:
        for index, total, count in sums:
            self.codebooks.flat[index] = int(total) // count

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignments = [nearest for _, nearest in self._assign(batch)]
            centroid_ids = np.column_stack(
                [nearest.entries for nearest in assignments]
            ).astype(np.uint8)
            codes = RaggedArray(
                centroid_ids.ravel(), np.arange(len(batch) + 1) * len(assignments)
            ).to_binary()
            errors = sum(nearest.errors for nearest in assignments)
            yield pa.record_batch({"row": batch["row"], "code": codes, "error": errors})

    def _assign(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, pivots.NearestResult]]:
        shape = len(batch), len(self._pivots), len(self._pivots[0])
        pivot_distances = batch["to_pivots"].flatten().to_numpy().reshape(shape)
        for i, subvectors in enumerate(self._parts(batch["point"])):
            centroids = self.codebooks[i]
            yield subvectors, pivots.find_nearest(
                subvectors, pivot_distances[:, i], centroids, self._pivots[i]
            )

    def _parts(self, points: pa.Array) -> np.ndarray:
        n_parts, _, subvector_dim = self.codebooks.shape
        return (
            points.flatten()
            .to_numpy()
            .reshape(-1, n_parts, subvector_dim)
            .swapaxes(0, 1)
        )
