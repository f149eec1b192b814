"""Tests for k-means with heap-ordered bounds against a brute-force reference implementation."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strikewise.llm import clustering
from strikewise.llm.clustering import GapHeaps, KMeans, cluster_vectors
from tests.support import assert_same_rows, collect_rows

SCHEMA = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])


def reference_k_means(rows, settings: KMeans) -> list[dict]:
    """Run Lloyd's algorithm using Python's arbitrary-precision integers."""

    def is_valid(vector):
        limit = settings.largest_component() / settings.scale
        has_expected_dims = vector is not None and len(vector) == settings.dimensions
        return has_expected_dims and all(
            x is not None and abs(x) <= limit for x in vector
        )

    def sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"{settings.seed}:{row[0]}".encode()).digest(),
            row[1],
        )

    def find_nearest(vector):
        sq_distances = (
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        )
        return min(
            (sq_distance, index) for index, sq_distance in enumerate(sq_distances)
        )

    quantized = [
        (n, [math.floor(settings.scale * x) for x in v]) for n, v in rows if is_valid(v)
    ]
    centroids = [
        vector for _, vector in sorted(quantized, key=sampling_key)[: settings.clusters]
    ]
    for _ in range(settings.passes):
        members = [[] for _ in centroids]
        for _, vector in quantized:
            members[find_nearest(vector)[1]].append(vector)
        means = (
            [sum(column) // len(vectors) for column in zip(*vectors)]
            for vectors in members
        )
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    assignments = [(vec_id, *find_nearest(vector)) for vec_id, vector in quantized]
    inertia = Counter()
    for _, distance, cluster in assignments:
        inertia[cluster] += distance
    return [
        {"vec_id": vec_id, "cluster": cluster, "distance": distance}
        | {"cluster_inertia": inertia[cluster], "inertia": inertia.total()}
        | {"centroid": centroids[cluster]}
        for vec_id, distance, cluster in assignments
    ]


def create_embeddings_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_cols = (
        f"'extra' AS {name}" for name in ("cluster", "vector", "key", "previous")
    )
    return (
        spark.createDataFrame(table).selectExpr("*", *conflicting_cols).repartition(3)
    )


def assert_matches_reference(spark, rows, settings):
    report = cluster_vectors(create_embeddings_df(spark, rows), settings).report()
    assert_same_rows(collect_rows(report), reference_k_means(rows, settings))


def test_only_vectors_with_expired_gaps_are_rescanned(spark, monkeypatch):
    def rescan_spy(vectors, *args):
        rescan_counts.append(vectors.count())
        return original_rescan(vectors, *args)

    rng = random.Random(1)
    original_rescan = clustering._rescanned
    rescan_counts = []
    centres = [[rng.uniform(-4, 4) for _ in range(3)] for _ in range(5)]
    rows = [(n, [rng.gauss(x, 1) for x in rng.choice(centres)]) for n in range(2000)]
    monkeypatch.setattr(clustering, "_rescanned", rescan_spy)
    assert_matches_reference(spark, rows, KMeans(clusters=6, dimensions=3))
    assert (
        rescan_counts[0] == 2000
        and len(rescan_counts) > 5
        and max(rescan_counts[-3:]) < 400
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    rng = random.Random(2)
    rows = [(n, [float(rng.randrange(-3, 4)) for _ in range(2)]) for n in range(150)]
    rows += [(7, [1.0, 1.0])] * 80 + [(None, [0.5, -0.5]), (2**62, [-0.001, 0.0])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 0.0],
        [-math.inf, 0.0],
    ]
    rows += [
        (1000 + n, vector) for n, vector in enumerate([*invalid_vectors, [1e30, 0.0]])
    ]
    assert_matches_reference(
        spark, rows, KMeans(clusters=12, passes=4, dimensions=2, scale=1)
    )


def test_distances_are_exact_beyond_double_precision(spark):
    rows = [(n, [7e8 + n % 5, -7e8 + n % 3]) for n in range(30)]
    assert_matches_reference(
        spark, rows, KMeans(clusters=3, passes=2, dimensions=2, scale=1)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, [2.0])], [(1, [2.0]), (2, [2.0])]]
)
def test_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference(spark, rows, KMeans(dimensions=1))


def test_heap_entry_is_popped_once_when_cluster_drift_reaches_its_key(spark):
    def push(*entries):
        rows = [(vec_id, [0], 0, cluster, key) for vec_id, cluster, key in entries]
        heaps.push(spark.createDataFrame(rows, clustering.ENTRY_SCHEMA))

    def collect_ids(entries):
        return sorted(row.vec_id for row in entries.collect())

    heaps = GapHeaps(spark, 2)
    push((1, 0, 1.0), (2, 0, 5.0), (3, 1, 1.0), (4, 1, math.inf))
    assert collect_ids(heaps.pop(np.array([1.0, 0.5]))) == [1]
    push((1, 1, 0.4))
    expired = heaps.pop(np.array([1.0, 0.5]))
    assert collect_ids(expired) == [1, 3] and collect_ids(heaps.entries()) == [2, 4]


def test_rejects_centroids_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(create_embeddings_df(spark, []), KMeans(clusters=10**6))
