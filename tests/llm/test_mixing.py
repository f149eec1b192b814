"""Tests for source mixing: per-source targets, epochs and weighted sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strikewise.llm.mixing import (
    TokenBudget,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.support import collect_by_key, create_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "～", "b", "a2", "a10", "B", ""]
    docs = table(spark, [(1, "", source) for source in sources * 2], DOCUMENTS_SCHEMA)
    weights = dict(assign_round_robin_weights(docs, [5, 2, 1]).collect())
    assert [weights[source] for source in reversed(sources)] == [5, 2, 1, 5, 2, 1, 5, 2]


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # With a 1,000-word budget, "a" is capped at 30. Only after its excess is redistributed
    # does "b", at 485, exceed its cap of 360.
    source_sizes = {"a": 10, "b": 120, "c": 700, None: 170}
    rng = random.Random(6)
    rows = []
    for source, remaining in source_sizes.items():
        while remaining:
            n_words = min(rng.randrange(9), remaining)
            rows.append((len(rows), "word\n" * n_words or None, source))
            remaining -= n_words
    weights = create_df(
        spark, [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 1.0)], WEIGHTS_SCHEMA
    )
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    plan = collect_by_key(plan_mix(docs, weights), "doc_id")
    expected = {
        "a": (30, {3}),
        "b": (360, {3}),
        "c": (305, {0, 1}),
        None: (305, {1, 2}),
    }
    for source, (target, copies) in expected.items():
        source_rows = [row for row in plan.values() if row["source"] == source]
        assert {(row["source_size"], row["target"]) for row in source_rows} == {
            (source_sizes[source], target)
        }
        assert {row["copies"] for row in source_rows if row["size"]} == copies
        assert (
            abs(sum(row["size"] * row["copies"] for row in source_rows) - target) <= 4
        )

    mixed_df = mix_sources(docs.union(docs).repartition(7), weights)
    assert mixed_df.columns == docs.columns
    actual_counts = Counter(row["doc_id"] for row in collect_rows(mixed_df))
    assert actual_counts == {
        doc_id: row["copies"] for doc_id, row in plan.items() if row["copies"]
    }


def test_mix_matches_plan_with_broadcasts_disabled(spark, without_broadcasts):
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, "1 2 3 4", "a few plain words", "word " * 40]
    rows = [
        (
            rng.choice([None, doc_id, doc_id]),
            rng.choice(texts),
            rng.choice(["a", "b", "", None]),
        )
        for doc_id in range(400)
    ]
    docs = table(spark, rows + [(-1, "one hot row", "a")] * 200, DOCUMENTS_SCHEMA)
    weights = create_df(spark, [("a", 5.0), ("b", 1.0), (None, 2.0)], WEIGHTS_SCHEMA)
    planned_counts = Counter()
    for row in collect_rows(plan_mix(docs, weights)):
        planned_counts[row["doc_id"], row["source"]] += row["copies"]
    actual_counts = Counter(
        (row["doc_id"], row["source"])
        for row in collect_rows(mix_sources(docs, weights))
    )
    assert actual_counts == +planned_counts and actual_counts[-1, "a"] in (2, 3)


def test_distinct_documents_are_mixed_without_a_shuffle(spark):
    docs = spark.range(100).selectExpr(
        "id AS doc_id", "'two words' AS text", "'a' AS source"
    )
    mixed_df = mix_sources(
        docs, create_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA), TokenBudget(share=1.5)
    )
    assert len(mixed_df.collect()) == 150
    assert "partitioning" not in mixed_df._jdf.queryExecution().simpleString()


def test_sampling_is_weighted_by_quality(spark):
    docs = table(
        spark, [(doc_id, "word", "only") for doc_id in range(9000)], DOCUMENTS_SCHEMA
    )
    quality = F.lit([1.0, 3.0, float("nan")])[(F.col("doc_id") % 3).cast("int")]
    # A key threshold that samples weight-1 documents at a rate of 0.2 samples weight-3
    # documents at 1 - 0.8 ** 3.
    budget = TokenBudget(share=(0.2 + 0.488) / 3)
    plan_df = plan_mix(
        docs, create_df(spark, [("only", 1.0)], WEIGHTS_SCHEMA), budget, quality=quality
    )
    sampling_rates = dict(
        plan_df.groupBy(F.col("doc_id") % 3).agg(F.avg("copies")).collect()
    )
    assert sampling_rates == pytest.approx({0: 0.2, 1: 0.488, 2: 0}, abs=0.025)


def test_skips_unweighted_and_empty_sources_and_keeps_null_ids(spark):
    rows = [
        (None, "a b", "kept"),
        (1, "word " * 100_000, "unlisted"),
        (2, " ", "blank"),
    ]
    weights = create_df(
        spark, [("kept", 1.0), ("blank", 9.0), ("unlisted", None)], WEIGHTS_SCHEMA
    )
    plan_df = plan_mix(table(spark, rows, DOCUMENTS_SCHEMA), weights).select(
        "doc_id", "target", "copies"
    )
    assert set(plan_df.collect()) == {(None, 6, 3), (1, 0, 0), (2, 0, 0)}


def test_plan_matches_sort_based_reference_sampling(spark):
    rng = random.Random(12)
    rows = [
        (doc_id, "word " * rng.randrange(1, 30), "ab"[doc_id % 2])
        for doc_id in range(300)
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    hashes = dict(
        docs.selectExpr("doc_id", "xxhash64(0, doc_id, source, text)").collect()
    )
    sizes = {doc_id: len(text.split()) for doc_id, text, _ in rows}
    expected = {}

    def sampling_key(doc_id):
        return -math.log(hashes[doc_id] % 2**64 / 2**64) / (1 + doc_id % 5)

    for source_index, share in enumerate((0.8, 0.2)):
        doc_ids = sorted(range(source_index, len(rows), 2), key=sampling_key)
        epochs, remaining = divmod(
            share * sum(sizes.values()), sum(map(sizes.get, doc_ids))
        )
        for doc_id in doc_ids:
            expected[doc_id] = epochs + (sizes[doc_id] / 2 <= remaining)
            remaining -= sizes[doc_id]
    weights = create_df(spark, [("a", 4.0), ("b", 1.0)], WEIGHTS_SCHEMA)
    plan_df = plan_mix(docs, weights, quality=1 + F.col("doc_id") % 5)
    assert dict(plan_df.select("doc_id", "copies").collect()) == expected
