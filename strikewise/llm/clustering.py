"""Exact k-means on integer vectors using heap-ordered bounds (Hamerly and Drake, 2015).

A vector's *gap* is the distance to its second-nearest centroid minus the distance to its nearest.
When the centroids move, the gap shrinks by at most the shift of the assigned centroid plus the
largest shift of any other. Each cluster accumulates this bound as its *drift* and stores its
vectors in a heap keyed by gap + drift at insertion time. Keys therefore never change, and a vector
cannot switch clusters until the drift reaches its key. Only then is it popped, compared with every
centroid and pushed again. Centroids are computed from per-cluster sums, which are updated
incrementally from the reassigned vectors.

The heaps are sequence heaps (Sanders, 2000) in shared storage, so they survive executor loss.
Vectors are never shuffled; each heap is distributed across the tasks that hold its vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strikewise.runtime import (
    get_broadcast_limit,
    materialize,
    resolve_output_folder,
    union_all,
)

ENTRY_SCHEMA = "vec_id bigint, vector array<int>, previous int, cluster int, key double"
NO_CLUSTER = -1
# Relative margin subtracted from keys, so rounding errors can pop a vector early but never late.
ROUNDING_TOLERANCE = 1e-9
DISTANCES_PER_STEP = 2**22


@dataclass(frozen=True)
class KMeans:
    """Settings for k-means clustering.

    Each component x is quantized to the integer floor(`scale` * x), which keeps every step exact.
    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`, in hash
    order. Each pass assigns every vector, then moves each centroid to its cluster's floored mean.
    """

    clusters: int = 8
    passes: int = 10
    dimensions: int = 64
    scale: int = 1024
    seed: int = 3

    def __post_init__(self):
        if min(self.clusters, self.dimensions, self.scale, self.passes + 1) < 1:
            raise ValueError(f"Sizes must be positive: {self}")

    def largest_component(self) -> int:
        """Return the limit on scaled magnitudes that keeps squared distances within int64."""
        return int((2**60 / self.dimensions) ** 0.5)


@dataclass(frozen=True)
class Clustering:
    """K-means result: `centroids` (one per row) and `members` (`vec_id`, `cluster`, `vector`)."""

    centroids: np.ndarray
    members: DataFrame

    def distances(self) -> DataFrame:
        """Return each vector's `cluster` and squared `distance` to its centroid."""
        centroids_bc = self.members.sparkSession.sparkContext.broadcast(self.centroids)

        @F.arrow_udf("bigint")
        def squared_distance(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
            residuals = _to_matrix(vectors) - centroids_bc.value[clusters.to_numpy()]
            return pa.array(np.square(residuals).sum(axis=1))

        return self.members.select(
            "vec_id", "cluster", squared_distance("vector", "cluster").alias("distance")
        )

    def report(self) -> DataFrame:
        """Return `distances` with `cluster_inertia`, total `inertia` and `centroid` added.

        Inertia is the sum of squared distances, or null if that overflows int64.
        """
        distances = materialize(self.distances())
        centroids = distances.sparkSession.createDataFrame(
            pa.table(
                {
                    "cluster": pa.array(range(len(self.centroids)), pa.int32()),
                    "centroid": pa.array(self.centroids.tolist(), pa.list_(pa.int64())),
                }
            )
        )
        # Safe to broadcast: one row per centroid, and `cluster_vectors` has checked their size.
        cluster_stats = (
            distances.groupBy("cluster")
            .agg(F.try_sum("distance").alias("cluster_inertia"))
            .withColumn("inertia", _sum_or_null_on_overflow("cluster_inertia"))
            .join(F.broadcast(centroids), "cluster")
        )
        joined = distances.join(F.broadcast(cluster_stats), "cluster")
        return joined.select(
            *distances.columns, "cluster_inertia", "inertia", "centroid"
        )


class GapHeaps:
    """One min-heap per cluster, stored as runs of entries sorted by cluster and `key`.

    Each push writes one run. Drift never decreases, so popped entries always form a prefix of a
    run, and the drift at the last pop marks where the remaining entries begin. A pop reads the key
    range from that point, using the Parquet page index to skip the rest. Runs are never rewritten.
    """

    def __init__(self, spark: SparkSession, clusters: int):
        self._spark = spark
        self._folder = resolve_output_folder(spark, None)
        self._runs: list[str] = []
        self._runs_at_last_pop = 0
        self.drift = np.zeros(clusters)

    def push(self, entries: DataFrame) -> DataFrame:
        """Write entries as a new run and read them back. Keys must include the current drift."""
        path = f"{self._folder}/run-{len(self._runs)}"
        entries.sortWithinPartitions("cluster", "key").write.parquet(path)
        self._runs.append(path)
        return self._read([path])

    def pop(self, drift_deltas: np.ndarray) -> DataFrame:
        """Increase each cluster's drift, then remove and return entries with key <= drift."""
        entries, self.drift = self.entries(), self.drift + drift_deltas
        self._runs_at_last_pop = len(self._runs)
        return entries.filter(_key() <= float(self.drift.max())).filter(
            _key() <= self._own_drift()
        )

    def entries(self) -> DataFrame:
        """Return all entries currently in the heaps."""
        old_runs = self._runs[: self._runs_at_last_pop]
        new_runs = self._runs[self._runs_at_last_pop :]
        remaining = self._read(old_runs).filter(_key() > float(self.drift.min()))
        entries = union_all(
            [remaining.filter(_key() > self._own_drift()), self._read(new_runs)]
        )
        return entries.coalesce(self._tasks)

    @cached_property
    def _tasks(self) -> int:
        """Number of partitions in the first run, which contains every vector."""
        return max(self._read(self._runs[:1]).rdd.getNumPartitions(), 1)

    def _read(self, run_paths: list[str]) -> DataFrame:
        return self._spark.read.schema(ENTRY_SCHEMA).parquet(*run_paths)

    def _own_drift(self) -> Column:
        drift_literals = ", ".join(f"{drift!r}D" for drift in self.drift.tolist())
        return F.expr(f"array({drift_literals})[cluster]")


def cluster_vectors(embeddings: DataFrame, settings: KMeans = KMeans()) -> Clustering:
    """Cluster the `embedding` column, with the same result as reassigning every vector each pass.

    A vector is excluded if it is null, its length differs from `dimensions`, or any component is
    null, non-finite or beyond `largest_component`. Distance ties go to the lowest cluster index,
    and an empty cluster keeps its centroid. The number of centroids is capped at the number of
    vectors, and empty input produces no rows. Rows are not deduplicated. When choosing initial
    centroids, a null `vec_id` sorts last and vectors that share an id are taken in ascending order.
    Other columns are ignored.
    """
    spark = embeddings.sparkSession
    if 8 * settings.clusters * settings.dimensions > max(
        get_broadcast_limit(spark), 2**20
    ):
        raise ValueError(
            f"The centroids are too large to send to every executor: {settings}"
        )
    vectors = quantize_vectors(embeddings, settings).withColumn(
        "cluster", F.lit(NO_CLUSTER)
    )
    centroids = _init_centroids(vectors, settings)
    if not len(centroids):
        return Clustering(centroids, vectors.limit(0))

    heaps = GapHeaps(spark, len(centroids))
    # One row per cluster: the vector count, followed by the per-dimension sums.
    totals = np.zeros((len(centroids), 1 + settings.dimensions), np.int64)
    new_entries = heaps.push(_rescanned(vectors, centroids, heaps.drift))
    for _ in range(settings.passes):
        totals += _compute_cluster_deltas(new_entries, totals.shape)
        counts, sums = totals[:, :1], totals[:, 1:]
        new_centroids = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
        if np.array_equal(new_centroids, centroids):
            break
        stale_entries = heaps.pop(_max_gap_decrease(centroids, new_centroids))
        centroids = new_centroids
        new_entries = heaps.push(_rescanned(stale_entries, centroids, heaps.drift))
    return Clustering(centroids, heaps.entries().select("vec_id", "vector", "cluster"))


def quantize_vectors(embeddings: DataFrame, settings: KMeans) -> DataFrame:
    """Return the `vec_id` and scaled integer `vector` of each valid embedding."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * settings.scale
        return F.when(
            F.abs(scaled) <= settings.largest_component(), F.floor(scaled).cast("int")
        )

    candidates = embeddings.filter(F.array_size("embedding") == settings.dimensions)
    vectors = candidates.select(
        F.col("vec_id").cast("long"), F.transform("embedding", quantize).alias("vector")
    )
    return vectors.filter(F.forall("vector", F.isnotnull))


def _init_centroids(vectors: DataFrame, settings: KMeans) -> np.ndarray:
    sampling_key = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )
    candidates = vectors.select(sampling_key.alias("draw"), "vector")
    sample = candidates.orderBy(F.asc_nulls_last("draw"), "vector").take(
        settings.clusters
    )
    return np.array([row.vector for row in sample], np.int64).reshape(
        -1, settings.dimensions
    )


def _max_gap_decrease(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Bound each cluster's gap decrease by its centroid's shift plus the largest other shift."""
    shifts = np.sqrt(np.square(after - before).sum(axis=1))
    second_largest, largest = np.sort(np.append(shifts, 0.0))[-2:]
    return shifts + np.where(shifts == largest, second_largest, largest)


def _rescanned(
    vectors: DataFrame, centroids: np.ndarray, drift: np.ndarray
) -> DataFrame:
    """Compare each vector with every centroid and return the resulting heap entries."""
    state_bc = vectors.sparkSession.sparkContext.broadcast((centroids, drift))
    chunk_size = max(DISTANCES_PER_STEP // len(centroids), 1)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_centroids, drifts = state_bc.value
        for chunk in (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            nearest, upper, lower = _compute_distance_bounds(
                _to_matrix(chunk["vector"]), all_centroids
            )
            keys = (lower + drifts[nearest]) * (1 - ROUNDING_TOLERANCE) - upper
            with_cluster = chunk.append_column("cluster", pa.array(nearest, pa.int32()))
            yield with_cluster.append_column("key", pa.array(keys))

    return vectors.selectExpr("vec_id", "vector", "cluster AS previous").mapInArrow(
        assign_clusters, ENTRY_SCHEMA
    )


def _compute_distance_bounds(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each vector's nearest centroid index and its distances to the nearest two centroids.

    The second distance is infinite if there is only one centroid.
    """
    sq_norms = np.square(vectors).sum(axis=1)
    centroid_sq_norms = np.square(centroids).sum(axis=1)
    # Matrix multiplication is much faster in float64, and exact while no product can exceed 2**53.
    dtype = (
        np.float64 if max(sq_norms.max(), centroid_sq_norms.max()) < 2**53 else np.int64
    )
    dot_products = (vectors.astype(dtype) @ centroids.astype(dtype).T).astype(np.int64)
    sq_distances = sq_norms[:, None] + centroid_sq_norms - 2 * dot_products
    rows = np.arange(len(vectors))
    nearest = sq_distances.argmin(axis=1)
    distances = np.sqrt(sq_distances)
    upper = distances[rows, nearest]
    distances[rows, nearest] = np.inf
    return nearest, upper, distances.min(axis=1)


def _compute_cluster_deltas(entries: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Return the change in each cluster's count and component sums due to reassigned vectors."""
    signed_updates = entries.filter("cluster != previous").selectExpr(
        "inline(array((cluster AS cluster, 1L AS sign), (previous AS cluster, -1L AS sign)))",
        "array_prepend(vector, 1) AS amounts",
    )
    sums = (
        signed_updates.filter(F.col("cluster") != NO_CLUSTER)
        .select("cluster", "sign", F.posexplode("amounts").alias("place", "amount"))
        .groupBy("cluster", "place")
        .agg(F.sum(F.col("sign") * F.col("amount")).alias("total"))
        .toArrow()
    )
    deltas = np.zeros(shape, np.int64)
    deltas[sums["cluster"].to_numpy(), sums["place"].to_numpy()] = sums[
        "total"
    ].to_numpy()
    return deltas


def _sum_or_null_on_overflow(column: str) -> Column:
    global_window = Window.partitionBy(F.lit(0))
    all_non_null = F.bool_and(F.isnotnull(column)).over(global_window)
    return F.when(all_non_null, F.try_sum(column).over(global_window))


def _key() -> Column:
    return F.col("key")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)
