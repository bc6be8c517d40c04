"""K-means (Lloyd, 1982) on integer vectors, with distances computed from scalar lookup tables.

Vectors are quantized to integers and materialized once as dictionary-encoded blocks. A block stores
the distinct values of each dimension and represents vectors as indices into that dictionary. Each
iteration precomputes the squared difference between every dictionary value and every centroid, so
a distance is a sum of table lookups, with no per-vector subtraction or squaring.

All arithmetic is exact, so the result does not depend on the partitioning. The vectors are never
shuffled: each task emits one partial sum per centroid and dimension.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    forall,
    lit,
    sha2,
    size,
    transform,
    try_sum,
    when,
)

from lapwise.llm.batches import (
    Columns,
    map_batches,
    compress_arrays,
    iter_records,
    decompress_arrays,
)
from lapwise.llm.corpus import working_tables
from lapwise.storage import materialize

NUM_CLUSTERS = 8
NUM_ITERATIONS = 10
DIMENSIONS = 64
QUANTIZATION_SCALE = 1024
SEED = 3

_VECTORS_PER_BLOCK = 4096
_BLOCKS_SCHEMA = "ids array<long>, listed binary, values binary, codes binary"
_SUMS_SCHEMA = "cluster int, dimension int, total decimal(38,0), members long"
_ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long"


class CodedBlock(NamedTuple):
    """A block of dictionary-encoded vectors. `codes[dimension, vector]` is an index into `values`.

    `values` concatenates the distinct values of each dimension; dimension `d` has `listed[d]`.
    """

    listed: np.ndarray
    values: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "CodedBlock":
        """Dictionary-encode a matrix with one row per vector."""
        values, codes = zip(
            *(np.unique(column, return_inverse=True) for column in vectors.T)
        )
        cardinalities = np.array([len(dim_values) for dim_values in values])
        offsets = np.cumsum(cardinalities) - cardinalities
        return cls(
            cardinalities, np.concatenate(values), np.array(codes) + offsets[:, None]
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid (lowest index on ties) and squared distance."""
        centroid_values = np.repeat(centroids.T, self.listed, axis=0)
        all_values = np.append(self.values, centroids)
        value_range = int(all_values.max()) - int(all_values.min())
        # Fall back to arbitrary-precision Python integers if int64 could overflow.
        dtype = np.int64 if len(self.listed) * value_range**2 < 1 << 63 else object
        lookup_table = (
            self.values.astype(dtype)[:, None] - centroid_values.astype(dtype)
        ) ** 2
        distances = sum(lookup_table.take(codes, axis=0) for codes in self.codes)
        return distances.argmin(axis=1), distances.min(axis=1)

    def total(self, mask: np.ndarray) -> np.ndarray:
        """Sum the selected vectors, adding high and low 32 bits separately to avoid overflow."""
        high, low = np.divmod(self.values[self.codes[:, mask]], 1 << 32)
        return (high.sum(axis=1).astype(object) << 32) + low.sum(axis=1).astype(object)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for offset in range(0, len(batch), _VECTORS_PER_BLOCK):
            rows = batch.slice(offset, _VECTORS_PER_BLOCK)
            vectors = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
            yield [rows["vec_id"].to_pylist()], *zip(
                compress_arrays(CodedBlock.of(vectors))
            )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, CodedBlock]]:
    for row in iter_records(batches):
        cardinalities, values, codes = decompress_arrays(
            row[name] for name in CodedBlock._fields
        )
        yield row["ids"], CodedBlock(
            cardinalities, values, codes.reshape(len(cardinalities), -1)
        )


def _sum_by_cluster(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[Columns]:
    totals = np.zeros(centroids.shape, object)
    counts = np.zeros(len(centroids), np.int64)
    for _, block in _deserialize_blocks(batches):
        labels, _ = block.nearest(centroids)
        counts += np.bincount(labels, minlength=len(centroids))
        for cluster in np.unique(labels):
            totals[cluster] += block.total(labels == cluster)
    clusters, dimensions = np.indices(centroids.shape).reshape(2, -1)
    yield clusters, dimensions, totals.ravel().tolist(), counts[clusters]


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[Columns]:
    for ids, block in _deserialize_blocks(batches):
        labels, distances = block.nearest(centroids)
        yield ids, labels, [
            distance if distance < 1 << 63 else None for distance in distances.tolist()
        ]


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return each cluster's floored mean as its new centroid. Empty clusters keep their old one."""
    sums = map_batches(
        blocks, partial(_sum_by_cluster, centroids=centroids), _SUMS_SCHEMA
    )
    sums = (
        sums.where(col("members") > 0)
        .groupBy("cluster", "dimension")
        .sum("total", "members")
    )
    new_centroids = centroids.copy()
    for cluster, dimension, total, count in sums.collect():
        new_centroids[cluster, dimension] = int(total) // count
    return new_centroids


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Return `vec_id` and `vector`, the floor of `scale` times `embedding`.

    Only embeddings with exactly `dimensions` components, all finite, are kept.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    vector = transform(components, lambda x: floor(x * scale)).alias("vector")
    valid_embeddings = embeddings.where((size(components) == dimensions) & is_finite)
    return valid_embeddings.select(col("vec_id").cast("long"), vector)


class ClusteringResult(NamedTuple):
    """The `assignments` (`vec_id`, `cluster`, `distance`) and per-cluster centroid and inertia."""

    assignments: DataFrame
    centroids: list[list[int]]
    inertias: list[int | None]

    @property
    def inertia(self) -> int | None:
        """The sum of all squared distances, or None if it overflows int64."""
        return (
            None
            if None in self.inertias or sum(self.inertias) >> 63
            else sum(self.inertias)
        )


def cluster_vectors(
    embeddings: DataFrame,
    clusters: int = NUM_CLUSTERS,
    rounds: int = NUM_ITERATIONS,
    dimensions: int = DIMENSIONS,
    scale: int = QUANTIZATION_SCALE,
    seed: int = SEED,
) -> ClusteringResult:
    """Quantize `embeddings` (`vec_id`, `embedding`) and run up to `rounds` k-means iterations.

    Centroids are initialized to the vectors with the smallest SHA-256 of `<seed>:<vec_id>`.
    Duplicate ids are ordered by vector, and null ids sort last. With fewer vectors than `clusters`
    there is one centroid per vector, and empty input yields no centroids or assignments. Ties go to
    the centroid with the lowest index, and the centroid of an empty cluster is left unchanged.

    Vectors that are null, have the wrong length or contain a null or non-finite component are
    dropped. All other rows are clustered and returned, including those with null or duplicate ids.
    Scaled components are clamped to the int64 range; a distance or inertia that overflows it is
    null. Other columns are ignored.
    """
    if min(clusters, dimensions) < 1:
        raise ValueError("At least one cluster and one dimension are needed.")
    vectors = quantize_embeddings(embeddings, dimensions, scale)
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = vectors.orderBy(id_hash.asc_nulls_last(), "vector").take(clusters)
    centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
        -1, dimensions
    )
    with working_tables(embeddings.sparkSession, "k-means") as checkpoint:
        blocks = checkpoint(map_batches(vectors, _encode_blocks, _BLOCKS_SCHEMA))
        for _ in range(rounds):
            previous, centroids = centroids, _update_centroids(blocks, centroids)
            if np.array_equal(previous, centroids):
                break
        assignments = map_batches(
            blocks, partial(_assign_clusters, centroids=centroids), _ASSIGNMENTS_SCHEMA
        )
        assignments = materialize(assignments, "clusters")
    inertia = when(F.count("distance") == F.count("*"), try_sum("distance"))
    inertia_by_cluster = dict(assignments.groupBy("cluster").agg(inertia).collect())
    inertias = [inertia_by_cluster.get(cluster, 0) for cluster in range(len(centroids))]
    return ClusteringResult(assignments, centroids.tolist(), inertias)
