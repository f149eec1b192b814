"""Tests for seed-and-extend substring deduplication against a brute-force sliding window."""

import random

import pytest

from strikewise.llm.substrings import remove_duplicate_substrings
from strikewise.runtime import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_random_ids,
    generate_words,
    table,
    count_shuffled_text_rows,
)
from tests.support import collect_rows


def brute_force_substring_dedup(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        duplicate_starts = (
            start for start, window in enumerate(windows) if window in seen
        )
        removed_positions = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + window_size)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results[doc_id] = len(words), sorted(removed_positions), remaining_words
        seen.update(windows)
    return results


def assert_matches_brute_force(spark, rows, window_size, anchor_words):
    actual = {}
    for row in collect_rows(
        remove_duplicate_substrings(table(spark, rows), window_size, anchor_words)
    ):
        spans = [(repeat["start"], repeat["end"]) for repeat in row["repeats"]]
        assert all(end < start for (_, end), (start, _) in zip(spans, spans[1:]))
        removed_positions = [pos for span in spans for pos in range(*span)]
        assert row["n_removed"] == len(removed_positions)
        actual[row["doc_id"]] = (
            row["n_words"],
            removed_positions,
            (row["text"] or "").encode().split(),
        )
    assert actual == brute_force_substring_dedup(rows, window_size)


def test_deduplicates_shared_passages_copies_and_periodic_text_at_default_window_size(
    spark,
):
    rng = random.Random(3)
    passage = generate_words(rng, 200)
    long_text = generate_words(rng, 30_000)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 400),
        *[passage] * 20,
        *EDGE_CASE_TEXTS,
    ]
    for length in [49, 50, 51, *(rng.randrange(30, 200) for _ in range(60))]:
        start = rng.randrange(201 - length)
        texts.append(
            generate_words(rng, 9)
            + passage[start : start + length]
            + generate_words(rng, 70)
        )
    texts += [["la"] * length for length in (49, 50, 300)] + [
        ["a", "b"] * 60,
        ["b", "a"] * 25,
    ]
    assert_matches_brute_force(spark, assign_random_ids(rng, texts), 50, 20)


@pytest.mark.parametrize("anchor_words", [1, 4, 10])
def test_handles_false_positive_anchors_from_two_word_vocabulary(spark, anchor_words):
    rng = random.Random(anchor_words)
    texts = [generate_words(rng, rng.randrange(40), 2) for _ in range(80)]
    assert_matches_brute_force(spark, assign_random_ids(rng, texts), 10, anchor_words)


def test_preserves_whitespace_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (1, "z a b c"),
        (3, None),
    ]
    rows += [(2, "x\n\ny a  b\tc z"), (2, "x\n\ny a  b\tc z")]
    actual = (
        remove_duplicate_substrings(table(spark, rows), 3, 2)
        .select("doc_id", "text", "n_removed")
        .collect()
    )
    expected = [(*row, 0) for row in rows[:5]] + [(2, "x\n\ny z", 3)] * 2
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("may_broadcast, shuffled", [(True, 1), (False, 41)])
def test_shuffles_only_texts_with_duplicates_when_broadcast_is_possible(
    spark, request, may_broadcast, shuffled
):
    if not may_broadcast:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(8)
    texts = [" ".join(generate_words(rng, 60)) for _ in range(40)]
    deduplicated_df = remove_duplicate_substrings(
        materialize(table(spark, list(enumerate([*texts, texts[7]]))))
    )
    assert {row.doc_id: row.text for row in deduplicated_df.collect()} == dict(
        enumerate([*texts, ""])
    )
    assert shuffled - 1 <= count_shuffled_text_rows(deduplicated_df) <= shuffled
