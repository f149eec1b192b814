"""Detect benchmark contamination using suffix arrays built over the training documents.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every benchmark suffix. Documents are never shuffled. Within a pass, each suffix array is built
once and queried with the benchmark block by block. Multiple passes over the documents are needed
only if the benchmark is too large to broadcast, and only the findings are kept between passes.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.llm.suffix_arrays import SuffixArray
from strikewise.llm.words import (
    LOWER_CASE_WITHOUT_PUNCTUATION,
    TokenizedTexts,
    expand_ranges,
    merge_spans,
    split_words,
    make_text_udf,
)
from strikewise.runtime import Lookup

FINDINGS_SCHEMA = """struct<
    n_words: bigint,
    hit_spans: array<struct<start: int, end: int>>,
    matches: array<struct<item_id: string, start: int, length: int>>>"""


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for n-gram overlap detection.

    A document is contaminated if it contains `window_words` consecutive words of a benchmark item.
    Shorter items must match in full. A-Z are lowercased, and words are runs of ASCII letters,
    digits and non-ASCII characters.

    `shard_bytes` is the amount of training text per suffix array, `block_bytes` the amount of
    benchmark text searched at once, and `pass_bytes` the maximum broadcast per pass. These three
    settings do not affect the results.
    """

    window_words: int = 10
    shard_bytes: int = 4 * 1024 * 1024
    block_bytes: int = 8 * 1024 * 1024
    pass_bytes: int = 128 * 1024 * 1024

    def __post_init__(self):
        if (
            min(self.window_words, self.shard_bytes, self.block_bytes, self.pass_bytes)
            < 1
        ):
            raise ValueError(f"Sizes must be positive: {self}")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_spans` and `matches` for each document.

    `hit_spans` are the word ranges covered by benchmark n-grams. `matches` holds the longest exact
    match for each matching item: `item_id` as a string, the `start` word offset and the `length`.
    Ties go to the earliest match.

    Documents and items with null text or no words never match. Items that share an id are treated
    as one, and a null `item_id` becomes the empty string. Rows are processed independently, so null
    and duplicate document ids are allowed. A document is never split across suffix arrays. Other
    columns are ignored. An empty benchmark produces no matches, and empty `docs` produces no rows.
    """
    results = _search_benchmark(docs.select("doc_id", "text"), benchmark, settings)
    return results.select("row.doc_id", "findings.*")


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    results = _search_benchmark(docs, benchmark, settings)
    return results.filter(F.size("findings.matches") == 0).select("row.*")


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return each document as a `row` struct with its `findings` across all benchmark blocks."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.filter("text != ''").select(item_id, "text")
    total_bytes = items.select(
        F.sum(F.octet_length(F.concat("item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil(
        (total_bytes or 1) / min(settings.block_bytes, settings.pass_bytes)
    )
    n_passes = math.ceil((total_bytes or 1) / settings.pass_bytes)
    block_idx = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    hashed_docs = docs.select(
        F.struct("*").alias("row"), F.sha2("text", 256).alias("digest")
    )
    results = hashed_docs.withColumn("findings", F.lit(None).cast(FINDINGS_SCHEMA))
    for pass_idx in range(n_passes):
        if pass_idx:
            hits = results.filter(F.size("findings.matches") > 0).select(
                "digest", "findings"
            )
            results = Lookup(hits.dropDuplicates(["digest"]), ["digest"]).join_to(
                hashed_docs
            )
        pass_blocks = (
            items.filter(block_idx == i).distinct()
            for i in range(pass_idx, n_blocks, n_passes)
        )
        blocks_bc = docs.sparkSession.sparkContext.broadcast(
            _tokenize_blocks(pass_blocks)
        )
        results = results.withColumn("findings", _update_findings(blocks_bc, settings))
    return results


def _tokenize_blocks(blocks: Iterable[DataFrame]) -> list[tuple[list[str], dict]]:
    """Return each block's item ids and tokens as plain types that executors can deserialize."""
    return [
        (
            items["item_id"].to_pylist(),
            vars(_tokenize_texts(items["text"].combine_chunks())),
        )
        for items in (block.toArrow() for block in blocks)
    ]


def _tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, LOWER_CASE_WITHOUT_PUNCTUATION)


def _update_findings(blocks_bc: Broadcast, settings: OverlapSettings) -> Column:
    def search(texts, previous_findings):
        shard = _tokenize_texts(texts)
        spans = defaultdict(list)
        matches = defaultdict(list)
        index = SuffixArray(shard)
        for item_ids, item_tokens in blocks_bc.value:
            block_spans, longest_matches = _search_shard(
                shard, index, TokenizedTexts(**item_tokens), settings.window_words
            )
            for doc_idx, match_by_item in longest_matches.items():
                spans[doc_idx] += block_spans[doc_idx]
                matches[doc_idx] += [
                    (item_ids[item_idx], *match)
                    for item_idx, match in match_by_item.items()
                ]
        for doc_idx, ((start, end), previous) in enumerate(
            zip(shard.ranges(), previous_findings.to_pylist())
        ):
            if previous:
                spans[doc_idx] += [
                    tuple(span.values()) for span in previous["hit_spans"]
                ]
                matches[doc_idx] += [
                    tuple(match.values()) for match in previous["matches"]
                ]
            yield end - start, merge_spans(spans[doc_idx]), _best_match_per_item(
                matches[doc_idx]
            )

    return make_text_udf(search, FINDINGS_SCHEMA, settings.shard_bytes)(
        "row.text", "findings"
    )


def _best_match_per_item(
    matches: list[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    sorted_matches = sorted(matches, key=lambda match: (match[2], -match[1]))
    return sorted({match[0]: match for match in sorted_matches}.values())


def _search_shard(
    shard: TokenizedTexts, index: SuffixArray, items: TokenizedTexts, window_words: int
) -> tuple[dict, dict]:
    """Return matched word spans and each item's longest (start, length) match, by document."""
    shard_token_ids = (
        pc.index_in(items.vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
    )
    pattern = np.insert(shard_token_ids[items.ids], items.bounds[1:], -1)
    item_lengths = np.diff(items.bounds)
    item_by_position = np.repeat(np.arange(len(item_lengths)), item_lengths + 1)
    min_lengths = np.clip(item_lengths, 1, window_words)[item_by_position]

    match_lengths = np.zeros(len(index.tokens), np.int32)
    longest_matches = defaultdict(dict)
    for length, suffixes, rank_starts, rank_ends in index.matches(pattern, min_lengths):
        item_indices, rank_starts, rank_ends = np.unique(
            np.stack([item_by_position[suffixes], rank_starts, rank_ends]), axis=1
        )
        range_indices, ranks = expand_ranges(rank_starts, rank_ends)
        positions = index.order[ranks]
        match_lengths[positions] = length
        # Lengths ascend and positions descend, so the longest, earliest match is written last.
        descending_order = np.argsort(-positions)
        hits = np.stack(
            [item_indices[range_indices], *index.locate(positions)], axis=1
        )[descending_order]
        for item_idx, doc_idx, start in hits.tolist():
            longest_matches[doc_idx][item_idx] = start, length

    spans = defaultdict(list)
    positions = np.flatnonzero(match_lengths)
    hits = np.stack([*index.locate(positions), match_lengths[positions]], axis=1)
    for doc_idx, start, length in hits.tolist():
        spans[doc_idx].append((start, start + length))
    return spans, longest_matches
