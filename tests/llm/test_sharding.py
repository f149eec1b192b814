"""Tests for the balance, locality and numbering of k-d tree shards."""

import math
import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest

from strikewise.llm.sharding import build_kd_tree, shard_documents, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.support import collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars double"
)


def size(row):
    return len((row["text"] or "").encode()) + 1


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in collect_rows(sharded_df):
        shards[row["shard"]].append(row)
    for rows in shards.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    return shards


@pytest.fixture(scope="module")
def docs(spark):
    """Return a skewed corpus in which a third of the rows have identical metadata."""
    rng = random.Random(5)
    rows = [(doc_id, "same", "en", "hot", 4.0) for doc_id in range(1000)]
    for doc_id in range(1000, 3000):
        text = rng.choice([*EDGE_CASE_TEXTS, "é" * rng.randrange(60)])
        n_chars = rng.choice([None, math.nan, math.inf, *[float(len(text or ""))] * 9])
        rows.append(
            (doc_id, text, rng.choice(["en", "de", None]), f"s{doc_id % 7}", n_chars)
        )
    return table(spark, rows, DOCUMENTS_SCHEMA)


def test_shards_meet_target_size_and_are_independent_of_partitioning(docs):
    sizes = [size(row) for row in collect_rows(docs)]
    target_size = sum(sizes) / 10.5
    shards = group_by_shard(shard_documents(docs, target_size))
    assert sorted(shards) == list(range(11))
    for rows in shards.values():
        assert abs(sum(map(size, rows)) - sum(sizes) / 11) < max(sizes)
    assignments = {
        (r["doc_id"], r["shard"], r["slot"]) for rows in shards.values() for r in rows
    }
    resharded_df = shard_documents(docs.repartition(5, "source"), target_size).select(
        "doc_id", "shard", "slot"
    )
    assert len(assignments) == len(sizes) and set(resharded_df.collect()) == assignments


def test_splitting_on_widest_dimension_gives_compact_shards(spark, tmp_path):
    grid = [
        (x * 16 + y, "text", x, y * 1000, "same") for x in range(16) for y in range(16)
    ]
    points_df = table(
        spark, grid, "doc_id bigint, text string, x int, y int, shard string"
    )
    tree = build_kd_tree(points_df, min_shards=4, dimensions=["shard", "x", "y"])
    sharded_df = tree.assign(points_df)
    for shard_id, rows in group_by_shard(sharded_df).items():
        assert len(rows) == 64
        assert {(row["x"] // 8, row["y"] // 8000) for row in rows} == {
            divmod(shard_id, 2)
        }
    write_shards(sharded_df, str(tmp_path / "shards"))
    (shard_file,) = tmp_path.glob("shards/shard=3/*.parquet")
    assert pq.read_table(shard_file)["slot"].to_pylist() == list(range(64))


def test_duplicate_documents_are_rarely_adjacent(spark):
    docs = table(
        spark,
        [(doc_id, "text", "en", "a", 4.0) for doc_id in range(2000)] * 3,
        DOCUMENTS_SCHEMA,
    )
    (rows,) = group_by_shard(shard_documents(docs)).values()
    ids = [row["doc_id"] for row in sorted(rows, key=lambda row: row["slot"])]
    assert len(ids) == 6000 and sum(a == b for a, b in pairwise(ids)) < 0.05 * len(ids)


def test_assigns_shards_to_duplicates_null_ids_and_oversized_documents(spark):
    rows = [(None,) * 5] * 3 + [(1, "twice", "en", "a", 5.0)] * 2
    rows.append((2, "x" * 10**6, "en", "a", 1e6))
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    sharded_df = shard_documents(docs, min_shards=4)
    shards = group_by_shard(sharded_df)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert set(shards) <= {0, 1, 2, 3} and sum(map(len, shards.values())) == len(rows)


def test_shards_match_recursive_reference_tree_with_outliers(spark):
    def spread(points, axis):
        non_null_values = [point[axis] for point in points if point[axis] is not None]
        return max(non_null_values, default=0) - min(non_null_values, default=0)

    def assign_shards(points, first_shard, n_shards):
        if n_shards == 1:
            return {point["doc_id"]: first_shard for point in points}
        axis = max(
            axes, key=lambda name: spread(points, name) / spread(all_points, name)
        )
        points = sorted(
            points, key=lambda p: (p[axis] is not None, p[axis], p["lot"] % 2**64)
        )
        prefix_sums = list(accumulate(map(size, points), initial=0))
        target_size = n_shards // 2 / n_shards * prefix_sums[-1]
        split_index = min(
            range(len(prefix_sums)),
            key=lambda i: (abs(prefix_sums[i] - target_size), -i),
        )
        left = assign_shards(points[:split_index], first_shard, n_shards // 2)
        return left | assign_shards(
            points[split_index:], first_shard + n_shards // 2, n_shards - n_shards // 2
        )

    rng, axes = random.Random(8), ["n_chars", "year"]
    lengths = [
        1e9,
        -1e200,
        1e18,
        *[None] * 700,
        *(rng.randrange(5000) for _ in range(1500)),
    ]
    rows = [
        (i, "x" * (i % 9), length, rng.choice([1, 2, None]))
        for i, length in enumerate(lengths)
    ]
    docs = table(spark, rows, "doc_id bigint, text string, n_chars double, year int")
    all_points = collect_rows(
        docs.selectExpr("*", "xxhash64(doc_id, n_chars, year) AS lot")
    )
    sharded_df = shard_documents(docs, math.inf, min_shards=7, dimensions=axes)
    assert dict(sharded_df.select("doc_id", "shard").collect()) == assign_shards(
        all_points, 0, 7
    )
