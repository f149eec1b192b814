"""Exact top-k inner product search using a vector-approximation file (Weber et al., 1998).

The index is a table of pages. Each page stores a few thousand vectors, an equal-frequency grid for
each dimension, and a one-byte cell code for each component. A query first scans the codes to
compute lower and upper bounds on each vector's score. It then reads exact vectors in descending
order of upper bound, until no remaining vector could enter its top k.

Pages are grouped into shelves and queries into blocks, and each (shelf, block) pair is a tile of
bounded size. Within a tile, a query's running top k carries over between pages, so later pages
need few exact reads and the tile emits only the top rows for each query.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikewise.llm.tables import checkpoint_and_clean_shuffle
from strikewise.llm.words import expand_ranges

PAGE_SCHEMA = "page bigint, ids binary, copy_nos binary, edges binary, cells binary, vectors binary"
HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
TILE_KEY = ("shelf", "block")
# Number of score bounds or exact vector components processed per chunk.
VALUES_PER_STEP = 2**19


@dataclass(frozen=True)
class IndexLayout:
    """Index sizing: `cells` per dimension, components per page, and pages per side of a tile.

    More cells give tighter bounds and fewer exact reads. Larger tiles use more memory per task
    but shuffle less data. These settings do not affect search results.
    """

    cells: int = 128
    page_values: int = 2**18
    tile_pages: int = 16

    def __post_init__(self):
        if not 1 <= self.cells <= 256 or min(self.page_values, self.tile_pages) < 1:
            raise ValueError(f"Not a usable layout: {self}")


class TopKResults:
    """Running top-k `ids` and `scores` for each query, with its count of exact `reads`.

    Unfilled entries have a score of negative infinity.
    """

    def __init__(self, query_count: int, k: int):
        self.k = k
        self.ids = np.zeros((query_count, k), np.int64)
        self.scores = np.full((query_count, k), -np.inf)
        self.reads = np.zeros(query_count, np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge exact scores into the top k, breaking ties by ascending id."""
        updated, reads = np.unique(query_idx, return_counts=True)
        self.reads[updated] += reads
        query_idx = np.append(np.repeat(updated, self.k), query_idx)
        ids = np.append(self.ids[updated], ids)
        scores = np.append(self.scores[updated], scores)
        order = np.lexsort([ids, -scores, query_idx])
        top_idx = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(self.k)
        ]
        self.ids[updated], self.scores[updated] = ids[top_idx], scores[top_idx]


@dataclass(frozen=True)
class Page:
    """Vectors sorted by id, with each component binned by the `edges` of its dimension.

    `copy_nos` holds the number of earlier duplicates of each vector on the page.
    """

    ids: np.ndarray
    copy_nos: np.ndarray
    edges: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def approximate(
        cls, ids: np.ndarray, vectors: np.ndarray, cell_count: int
    ) -> "Page":
        """Build a page by quantising vectors on their per-dimension quantiles."""
        id_order = np.argsort(ids)
        counters = defaultdict(itertools.count)
        ids, vectors = ids[id_order], vectors[id_order]
        copy_nos = np.array(
            [next(counters[vector.tobytes()]) for vector in vectors], np.int32
        )
        edges = np.quantile(
            vectors, np.linspace(0, 1, cell_count + 1), axis=0, method="nearest"
        )
        cells = [
            np.searchsorted(splits, values)
            for splits, values in zip(edges[1:-1].T, vectors.T)
        ]
        return cls(
            ids, copy_nos, edges, np.column_stack(cells).astype(np.uint8), vectors
        )

    @classmethod
    def from_row(cls, row: dict[str, bytes]) -> "Page":
        ids = np.frombuffer(row["ids"], np.int64)
        vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
        edges = np.frombuffer(row["edges"]).reshape(-1, vectors.shape[1])
        cells = np.frombuffer(row["cells"], np.uint8).reshape(vectors.shape)
        return cls(ids, np.frombuffer(row["copy_nos"], np.int32), edges, cells, vectors)

    def to_row(self) -> dict[str, bytes]:
        return {name: values.tobytes() for name, values in vars(self).items()}

    def bounds(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of query indices with each vector's lower and upper score bounds."""
        dimensions = np.arange(self.cells.shape[1])
        cells = self.cells.astype(np.intp)
        low = self.edges[cells, dimensions]
        high = self.edges[cells + 1, dimensions]
        # The margin far exceeds the rounding error of the products, so the bounds always hold.
        centres = (low + high) / 2
        radii = (high - low) / 2 + 1e-9 * (abs(low) + abs(high))
        for query_idx in _iter_chunks(np.arange(len(queries)), len(self.ids)):
            chunk = queries[query_idx]
            estimate = chunk @ centres.T
            max_error = abs(chunk) @ radii.T
            yield query_idx, estimate - max_error, estimate + max_error

    def search(self, queries: np.ndarray, top_k: TopKResults) -> None:
        """Search this page and update `top_k` in place."""
        k = top_k.k
        for query_idx, lower, upper in self.bounds(queries):
            thresholds = top_k.scores[query_idx, -1]
            if np.isinf(thresholds).any() and len(self.ids) >= k:
                thresholds = np.partition(lower, -k)[:, -k]
            # Skip vectors with k earlier duplicates, since each of those wins the tie-break.
            chunk_idx, rows = np.nonzero(
                (upper >= thresholds[:, None]) & (self.copy_nos < k)
            )
            self._read_by_bound(
                queries, query_idx[chunk_idx], rows, upper[chunk_idx, rows], top_k
            )

    def _read_by_bound(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        rows: np.ndarray,
        upper: np.ndarray,
        top_k: TopKResults,
    ) -> None:
        """Score candidates in doubling batches by descending upper bound, pruning after each."""
        pending = np.lexsort([-upper, query_idx])
        rank_limit = top_k.k
        ranks = np.arange(len(pending)) - np.searchsorted(
            query_idx[pending], query_idx[pending]
        )
        while pending.size:
            for batch in _iter_chunks(pending[ranks < rank_limit], queries.shape[1]):
                scores = _dot(self.vectors[rows[batch]], queries[query_idx[batch]])
                top_k.offer(query_idx[batch], self.ids[rows[batch]], scores)
            is_viable = (ranks >= rank_limit) & (
                upper[pending] >= top_k.scores[query_idx[pending], -1]
            )
            pending = pending[is_viable]
            ranks = ranks[is_viable]
            rank_limit = 2 * rank_limit


@dataclass(frozen=True)
class ApproximationFile:
    """A materialized index of all valid vectors, reusable across searches."""

    pages: DataFrame
    page_count: int
    layout: IndexLayout

    def search(
        self, queries: DataFrame, k: int, exclude_own_id: bool = False
    ) -> DataFrame:
        """Return the k vectors with the highest inner product for each query.

        The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. Queries use the
        same schema and validation rules as the indexed vectors. Ties are broken by ascending id,
        and all vectors are returned if there are fewer than k. Scores are doubles, and are exact
        for integer components as long as the sums stay below 2**53.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        valid_df, partition_count = _partition_vectors(queries, self.layout)
        query_list = F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
        shelf_count, block_count = self._tiling(partition_count)
        pages_df = self.pages.select("*", (F.col("page") % shelf_count).alias("shelf"))
        blocks_df = (
            valid_df.groupBy("part")
            .agg(query_list)
            .withColumn("block", F.col("part") % block_count)
        )
        page_groups = pages_df.withColumn("block", _explode_range(block_count)).groupBy(
            *TILE_KEY
        )
        query_groups = blocks_df.withColumn(
            "shelf", _explode_range(shelf_count)
        ).groupBy(*TILE_KEY)

        def search_tile(page_table, query_table):
            return _search_tile(page_table, query_table, k, exclude_own_id)

        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        hits = page_groups.cogroup(query_groups).applyInArrow(search_tile, HITS_SCHEMA)
        hits = hits.withColumn("rank", F.row_number().over(rank_window))
        return hits.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _tiling(self, query_partitions: int) -> tuple[int, int]:
        """Return the smallest shelf and block counts that bound tile size and use every core."""
        block_count = math.ceil(query_partitions / self.layout.tile_pages)
        cores = self.pages.sparkSession.sparkContext.defaultParallelism
        shelf_count = math.ceil(
            max(self.page_count / self.layout.tile_pages, cores / block_count)
        )
        return min(shelf_count, self.page_count), block_count


def build_approximation_file(
    vectors: DataFrame, layout: IndexLayout = IndexLayout()
) -> ApproximationFile:
    """Index each row's `embedding` by its `vec_id`.

    Rows are dropped if they have a null id, a null vector, or a component that is null, NaN or
    above 1e150 in magnitude. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Shorter vectors are zero-padded. Other columns are ignored, and searching an empty
    index returns no rows.
    """
    valid_df, page_count = _partition_vectors(vectors, layout)

    def build_page(rows):
        page = Page.approximate(
            rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"]), layout.cells
        )
        return pa.Table.from_pylist(
            [{"page": rows["part"][0].as_py(), **page.to_row()}]
        )

    pages = valid_df.groupBy("part").applyInArrow(build_page, PAGE_SCHEMA)
    return ApproximationFile(checkpoint_and_clean_shuffle(pages), page_count, layout)


def _partition_vectors(
    vectors: DataFrame, layout: IndexLayout
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors with a hash partition id, and the partition count."""
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: F.abs(x) <= 1e150
    )
    deduped_df = (
        typed_df.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    valid_df = checkpoint_and_clean_shuffle(deduped_df)
    row_count, width = valid_df.select(F.count("*"), F.max(F.size("embedding"))).first()
    partition_count = max(math.ceil(row_count * (width or 1) / layout.page_values), 1)
    return (
        valid_df.withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), F.lit(partition_count))
        ),
        partition_count,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors into a zero-padded matrix.

    Components beyond `width` are dropped, as they would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)))
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _iter_chunks(items: np.ndarray, values_per_item: int) -> Iterator[np.ndarray]:
    chunk_size = max(VALUES_PER_STEP // values_per_item, 1)
    return (
        items[start : start + chunk_size] for start in range(0, len(items), chunk_size)
    )


def _dot(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products.

    Unlike in a matrix product, rounding does not depend on row position, so ties are preserved.
    """
    return (vectors * queries).sum(axis=1)


def _search_tile(
    page_table: pa.Table, query_table: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    query_rows = query_table["queries"].combine_chunks().flatten()
    top_k = TopKResults(len(query_rows), k + exclude_own_id)
    if len(page_table) and len(query_rows):
        pages = [Page.from_row(row) for row in page_table.to_pylist()]
        queries = _to_matrix(
            query_rows.field("embedding"), max(page.cells.shape[1] for page in pages)
        )
        for page in pages:
            page.search(queries[:, : page.cells.shape[1]], top_k)
    query_ids = np.repeat(query_rows.field("vec_id").to_numpy(), top_k.k)
    ids = top_k.ids.ravel()
    scores = top_k.scores.ravel()
    hits = pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})
    return hits.filter((scores > -np.inf) & ~((query_ids == ids) & exclude_own_id))
