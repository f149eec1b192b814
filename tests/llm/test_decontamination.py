"""Tests for suffix-array search against a brute-force comparison of all position pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strikewise.llm.decontamination import (
    OverlapSettings,
    find_contamination,
    remove_contaminated,
)
from strikewise.llm.suffix_arrays import SuffixArray, sort_suffixes
from strikewise.llm.words import split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_random_ids, generate_words, table
from tests.support import collect_by_key

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlaps(text, items, window):
    words = tokenize(text)
    hit_positions = set()
    longest = {}
    for item_id, item in ((str(raw_id), tokenize(text)) for raw_id, text in items):
        for start in range(len(words)):
            for offset in range(len(item)):
                pairs = [*zip(words[start : start + len(item)], item[offset:]), (0, 1)]
                length = next(pos for pos, (a, b) in enumerate(pairs) if a != b)
                if length >= min(window, len(item)):
                    hit_positions.update(range(start, start + length))
                    longest[item_id] = max(
                        longest.get(item_id, (0, 0)), (length, -start)
                    )
    return (
        len(words),
        sorted(hit_positions),
        sorted((n, -neg_start, length) for n, (length, neg_start) in longest.items()),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(values):
    tokens = np.unique([*values, 3], return_inverse=True)[1].tolist()
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert sort_suffixes(np.array(tokens)).tolist() == expected


def test_long_exact_match_is_reported_once():
    words = split_words(pa.array([" ".join(generate_words(random.Random(1), 3000))]))
    matches = SuffixArray(words).matches(np.append(words.ids, -1), np.full(3001, 10))
    assert [(length, suffixes.tolist()) for length, suffixes, _, _ in matches] == [
        (3000, [0])
    ]


@pytest.mark.parametrize(
    "overlap",
    [OverlapSettings(), OverlapSettings(6, 300, block_bytes=150, pass_bytes=400)],
)
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, overlap):
    rng = random.Random(4)
    items = [generate_words(rng, length, 3) for length in (4, 9, 10, 11, 25, 40)] + [
        generate_words(rng, 30)
    ]
    texts = [generate_words(rng, rng.randrange(60), 3) for _ in range(40)] + [
        ["la"] * 40,
        *EDGE_CASE_TEXTS,
    ]
    for item in items * 3:
        start = rng.randrange(3)
        texts.append(f"so: {', '.join(item[start : rng.randrange(9, 45)]).upper()}!")
    texts += [items[-1][:5], items[-1][5:10], generate_words(rng, 3000) + items[-1]]
    rows = assign_random_ids(rng, texts)
    benchmark = assign_random_ids(rng, [*items, ["la"] * 12, *EDGE_CASE_TEXTS, "?!"])
    benchmark += [benchmark[0], (benchmark[1][0], "w0 w0 w0")]

    contamination_df = find_contamination(
        table(spark, rows), table(spark, benchmark, ITEMS_SCHEMA), overlap
    )
    results = collect_by_key(contamination_df, "doc_id")
    for doc_id, text in rows:
        row = results[doc_id]
        hit_positions = [
            pos for span in row["hit_spans"] for pos in range(*span.values())
        ]
        matches = [tuple(match.values()) for match in row["matches"]]
        assert (row["n_words"], hit_positions, matches) == brute_force_overlaps(
            text, benchmark, overlap.window_words
        )


def test_removes_only_contaminated_rows_and_preserves_columns(spark):
    rows = [
        (1, "The answer is 42."),
        (None, "answer; IS"),
        (2, "answer"),
        (2, "answer"),
        (3, None),
    ]
    docs = table(spark, rows)
    clean_df = remove_contaminated(
        docs, table(spark, [(None, "Answer is")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 2, 3]
    assert remove_contaminated(docs, table(spark, [], ITEMS_SCHEMA)).count() == len(
        rows
    )
