"""Tests for the prefix-tree similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strikewise.llm import jaccard
from strikewise.llm.components import connected_components
from strikewise.llm.jaccard import SimilaritySettings
from strikewise.llm.prefix_tree import OrderedSets, PrefixTree
from strikewise.runtime import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_random_ids,
    generate_words,
    table,
    count_shuffled_text_rows,
)
from tests.support import create_df


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(sets, threshold):
    return {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def corpus():
    """Build near-threshold variants, chained edits, a shared passage, duplicates and edge cases."""
    rng = random.Random(1)
    base = generate_words(rng, 120)
    passage = generate_words(rng, 60)
    chain = [generate_words(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, base, rng.randrange(7)) for _ in range(120)
    ] + chain
    texts += [passage + generate_words(rng, rng.randrange(30)) for _ in range(40)]
    texts += [generate_words(rng, rng.randrange(1, 12), 2) for _ in range(50)]
    long_text = generate_words(rng, 40_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        "ONE",
        "ä b",
        "Ä b",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return assign_random_ids(rng, texts)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
    st.sampled_from([1, 23]),
)
def test_prefix_tree_matches_brute_force(small_sets, threshold, scale):
    sets = [
        {x * scale + i for x in members for i in range(scale)} for members in small_sets
    ]
    sizes = np.array([len(members) for members in sets])
    set_ids = np.arange(len(sets))
    ordered = OrderedSets(
        np.concatenate([sorted(members) for members in sets]), sizes, sizes
    )
    actual = {
        (indexed_id, probe_id): overlap
        for indexed_id, *matches in PrefixTree(ordered, set_ids).matches(
            set_ids, threshold, set_ids
        )
        for probe_id, overlap in zip(*matches)
    }
    similar_pairs = brute_force_similar_pairs(dict(enumerate(sets)), threshold)
    assert actual == {
        pair: len(sets[a] & sets[b])
        for a, b in similar_pairs
        for pair in ((a, b), (b, a))
    }


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(),
        SimilaritySettings(4, 0.85, block_shingles=900),
        SimilaritySettings(1, 0.5, 2000),
    ],
)
def test_clusters_match_brute_force_across_block_sizes(spark, corpus, similarity):
    sets = {doc_id: shingles(text, similarity.shingle_words) for doc_id, text in corpus}
    labels = components(sets, brute_force_similar_pairs(sets, similarity.ratio))
    actual = jaccard.cluster_near_duplicates(table(spark, corpus), similarity).collect()
    assert sorted(actual) == sorted((n, len(sets[n]), labels[n]) for n in sets)


def test_finds_all_similar_pairs_between_distinct_sets(spark, corpus):
    sets, canonical_ids, expected = {n: shingles(text, 5) for n, text in corpus}, {}, {}
    for doc_id in sorted(n for n in sets if sets[n]):
        if (
            canonical_id := canonical_ids.setdefault(frozenset(sets[doc_id]), doc_id)
        ) != doc_id:
            expected[canonical_id, doc_id] = 1
    expected |= brute_force_similar_pairs(
        {n: sets[n] for n in canonical_ids.values()}, Fraction(4, 5)
    )
    actual = jaccard.find_similar_pairs(
        table(spark, corpus), SimilaritySettings(block_shingles=4000)
    ).collect()
    assert sorted(actual) == sorted(
        (*pair, float(similarity)) for pair, similarity in expected.items()
    )


def test_deduplicates_pair_exactly_at_threshold(spark):
    words = [f"w{i}" for i in range(20)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:17], words[4:])
    )
    rows = [
        (3, full_text),
        (2, at_threshold),
        (2, at_threshold),
        (4, below_threshold),
        (5, "b"),
        (5, "a"),
        (6, None),
    ]
    docs = table(spark, [*rows, (None, full_text)])
    deduped_df = jaccard.drop_near_duplicates(docs, SimilaritySettings(1, 0.85))
    assert deduped_df.columns == docs.columns
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "text").collect()), key=str
    ) == [
        *(
            (2, at_threshold),
            (4, below_threshold),
            (5, "a"),
            (6, None),
            (None, full_text),
        )
    ]


@pytest.mark.parametrize("may_broadcast, shuffled", [(True, 0), (False, 42)])
def test_deduplication_shuffles_text_only_when_broadcast_is_disabled(
    spark, request, may_broadcast, shuffled
):
    if not may_broadcast:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(8)
    texts = [" ".join(generate_words(rng, 60)) for _ in range(40)]
    rows = list(enumerate([*texts, texts[7], f"{texts[9]} more"]))
    deduped_df = jaccard.drop_near_duplicates(materialize(table(spark, rows)))
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == rows[:40]
    assert count_shuffled_text_rows(deduped_df) == shuffled


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, 1000 + leaf) for leaf in range(500)),
        (7, 7),
    ]
    labels = components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_df(spark, [*edges, (5, None)], "a bigint, b bigint")
    )
    assert sorted(components_df.collect()) == sorted(
        item for item in labels.items() if item[0] > item[1]
    )
