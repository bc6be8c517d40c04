"""Tests for lookup-table k-means against a pure-Python reference using exact integer arithmetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lapwise.llm import clustering, queries
from tests.llm.support import to_multiset, read_sample_rows, sha256
from tests.support import make_df


def reference_clustering(rows, num_clusters=8, rounds=10, dimensions=64):
    """Return `(vec_id, cluster, squared_distance)` for each valid row, and the final centroids."""
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hash_ordered = sorted(
        valid_rows, key=lambda row: (row[0] is None, sha256(f"3:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in hash_ordered[:num_clusters]]

    def find_nearest_centroid(vector):
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        labels = [find_nearest_centroid(vector)[0] for _, vector in valid_rows]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(valid_rows, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in valid_rows
    ], centroids


def make_embeddings_df(spark, rows):
    vectors = make_df(
        spark, "vec_id bigint, embedding array<double>", rows
    ).repartition(3)
    return vectors.withColumns(
        {name: lit(name) for name in ("vector", "cluster", "distance")}
    )


def test_embedding_clusters_match_reference(spark, medium_data):
    assignments, centroids = reference_clustering(
        read_sample_rows(medium_data, "embeddings", "vec_id", "embedding")
    )
    inertias = Counter()
    for _, cluster, distance in assignments:
        inertias[cluster] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    actual = queries.embedding_clusters(spark, medium_data)
    assert [
        dtype for _, dtype in actual.dtypes
    ] == "bigint int bigint bigint bigint string".split()
    assert to_multiset(actual) == Counter(
        (*row, inertias[row[1]], inertias.total(), digests[row[1]])
        for row in assignments
    )


def test_handles_edge_cases_ties_and_skewed_duplicates(spark):
    rng = random.Random(1)
    rows = [
        (i, [rng.randint(-3, 3) / 1024, rng.uniform(-0.002, 0.002)]) for i in range(200)
    ]
    rows += [(i, [0.001, -0.001]) for i in range(200, 300)]
    rows += [(None, [0.5, 0.5]), (7, [-0.5, 0.0]), (7, [-0.5, 0.0]), (-1, [-0.0, 1e-9])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows += list(enumerate(invalid_vectors, 400))
    actual = clustering.cluster_vectors(
        make_embeddings_df(spark, rows), rounds=3, dimensions=2
    )
    assignments, centroids = reference_clustering(rows, rounds=3, dimensions=2)
    assert len(assignments) == len(rows) - len(invalid_vectors)
    assert (to_multiset(actual.assignments), actual.centroids) == (
        Counter(assignments),
        centroids,
    )


def test_duplicate_initial_centroids_leave_later_clusters_empty(spark):
    actual = clustering.cluster_vectors(
        make_embeddings_df(spark, [(1, [1.0]), (2, [1.0])]), dimensions=1
    )
    assert to_multiset(actual.assignments) == Counter([(1, 0, 0), (2, 0, 0)])
    assert (actual.centroids, actual.inertias) == ([[1024], [1024]], [0, 0])


def test_large_components_are_exact_and_distance_is_null_on_int64_overflow(spark):
    rows = [(1, [2.0**52]), (2, [2.0**52 + 1]), (3, [2.0**52 + 5]), (4, [-(2.0**52)])]
    two_clusters = clustering.cluster_vectors(
        make_embeddings_df(spark, rows), 2, rounds=3, dimensions=1
    )
    assignments, centroids = reference_clustering(rows, 2, rounds=3, dimensions=1)
    assert (to_multiset(two_clusters.assignments), two_clusters.centroids) == (
        Counter(assignments),
        centroids,
    )
    one_cluster = clustering.cluster_vectors(
        make_embeddings_df(spark, rows), 1, rounds=1, dimensions=1
    )
    assert set(to_multiset(one_cluster.assignments, "distance")) == {(None,)}
    assert one_cluster.inertia is None


def test_coded_block_dictionary_encodes_each_dimension():
    vectors = np.array([[5, -1], [5, 7], [2, -1]])
    block = clustering.CodedBlock.of(vectors)
    assert (block.listed.tolist(), block.values.tolist()) == ([2, 2], [2, 5, -1, 7])
    assert np.array_equal(block.values[block.codes].T, vectors)


def test_rejects_zero_clusters(spark):
    with pytest.raises(ValueError, match="cluster"):
        clustering.cluster_vectors(make_embeddings_df(spark, []), clusters=0)
