"""Deduplicate long substrings across documents using seed-and-extend matching.

1. **Winnow.** Each window of `min_words` words selects its minimum-hash n-gram as its anchor. The
   choice depends only on the window's content, so identical windows have the same anchor.
2. **Seed.** Documents are joined on their anchors. Each occurrence of a shared anchor is paired
   with the first occurrence only, so the number of seeds is linear in the number of occurrences.
3. **Extend.** Each seed is extended left and right while the two documents match, and counts as a
   duplicate if it reaches `min_words`.
4. **Resolve.** A seed that stops early may have a longer match in another earlier document. Its
   unmatched windows are compared with all other unmatched windows by fingerprint, which makes the
   result exact.
5. **Remove.** Overlapping duplicates are merged into maximal spans and removed from the text.

Words and word sequences are compared by 64-bit hashes.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikewise.llm.tables import checkpoint_and_clean_shuffle, split_by_keys
from strikewise.llm.words import (
    lengths_to_offsets,
    doubling_steps,
    expand_ranges,
    flatten_to_bytes,
    merge_spans,
    iter_chunk_slices,
    rolling_hashes,
    split_words,
    make_text_udf,
)
from strikewise.runtime import skew_join, union_all

# The text hash distinguishes rows that have the same id but different text.
TEXT_KEY = ["doc_id", "text_hash"]
# `stretch` is the seed's context, covering every window that selected its anchor: `before` word
# hashes, one hash for the whole anchor, then the hashes of the following words. `start` is the
# word offset of the context in the document.
SEED_SCHEMA = """doc_id bigint, text_hash int, anchor bigint, is_origin boolean,
    start int, before int, stretch binary"""
EXTENDED_SEED_SCHEMA = """doc_id bigint, text_hash int, is_repeat boolean, start int, end int,
    open_windows array<bigint>, open_starts array<int>"""
DEDUPLICATED_TEXT_SCHEMA = """text binary, n_words bigint, n_removed bigint,
    repeats array<struct<start: int, end: int>>"""
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class _Winnowing:
    """Selects an anchor n-gram of `anchor_words` words for each window of `min_words` words."""

    min_words: int
    anchor_words: int

    @property
    def grams_per_window(self) -> int:
        return self.min_words - self.anchor_words + 1

    def scan(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each text's word hashes, anchors, anchor positions and per-anchor window bounds."""
        words = split_words(texts)
        hashes = words.hashes()
        min_hashes = rolling_hashes(hashes, self.anchor_words)
        positions = np.arange(len(min_hashes), dtype=np.int32)
        for step in doubling_steps(self.grams_per_window):
            positions = np.where(
                min_hashes[step:] < min_hashes[:-step],
                positions[step:],
                positions[:-step],
            )
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        for start, end in words.ranges():
            selected = positions[start : max(start, end - self.min_words + 1)] - start
            run_starts = np.flatnonzero(np.diff(selected, prepend=-1))
            anchors = min_hashes[start + run_starts].view(np.int64)
            yield hashes[start:end], anchors, selected[run_starts], np.append(
                run_starts, len(selected)
            )


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Remove spans of at least `min_words` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    against the original input, and spans repeated only within one document are kept.
    `anchor_words` affects performance only.

    Returns one row per input row with `doc_id`, the remaining `text` with its original spacing,
    `n_words`, `n_removed`, and `repeats`, the maximal duplicate spans as word ranges. Null text
    has no words and stays null. Rows with the same id are not deduplicated against each other, and
    rows with a null id are excluded from matching and keep their full text. Each text is scanned
    in full by a single task, regardless of length. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    winnowing = _Winnowing(min_words, anchor_words)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text"
    )
    seeds = _find_seeds(texts.filter("doc_id IS NOT NULL"), winnowing)
    duplicate_spans = _find_duplicate_spans(_extend_seeds(seeds, winnowing), min_words)
    deduped_col = make_text_udf(_remove_spans, DEDUPLICATED_TEXT_SCHEMA)(
        "text", "spans.start", "spans.end"
    ).alias("cut")
    candidates, unmatched = split_by_keys(texts, duplicate_spans.select(TEXT_KEY))
    with_spans = union_all(
        [candidates.join(duplicate_spans, TEXT_KEY, "left"), unmatched]
    )
    deduped_df = with_spans.select("doc_id", deduped_col).select("doc_id", "cut.*")
    return deduped_df.withColumn("text", F.col("text").cast("string"))


def _find_shared_anchors(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return each text's `shared` anchor indices, and the first occurrences among them (`origins`)."""

    def extract_anchors(column):
        return (anchors for _, anchors, _, _ in winnowing.scan(column))

    anchors_udf = make_text_udf(extract_anchors, "array<bigint>")
    with_anchors = checkpoint_and_clean_shuffle(
        texts.select(*TEXT_KEY, anchors_udf("text").alias("anchors"))
    )
    occurrences = with_anchors.select(
        *TEXT_KEY, F.posexplode("anchors").alias("anchor_no", "anchor")
    )
    occurrence_key = F.struct(*TEXT_KEY, "anchor_no")
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.min(occurrence_key).alias("origin"), F.max("doc_id").alias("last_id"))
        .filter("origin.doc_id < last_id")
    )
    origin_idx = F.when(occurrence_key == F.col("origin"), F.col("anchor_no"))
    return checkpoint_and_clean_shuffle(
        skew_join(occurrences, shared_anchors, ["anchor"])
        .groupBy(*TEXT_KEY)
        .agg(
            F.collect_set("anchor_no").alias("shared"),
            F.collect_set(origin_idx).alias("origins"),
        )
    )


def _find_seeds(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return every occurrence of a shared anchor with its surrounding context."""

    def build_seeds(batches):
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                yield _build_seed_batch(batch[chunk_slice], winnowing)

    shared_anchors = _find_shared_anchors(texts, winnowing)
    candidates, _ = split_by_keys(texts, shared_anchors.select(TEXT_KEY))
    with_anchors = candidates.dropDuplicates(TEXT_KEY).join(shared_anchors, TEXT_KEY)
    return checkpoint_and_clean_shuffle(
        with_anchors.mapInArrow(build_seeds, SEED_SCHEMA)
    )


def _build_seed_batch(texts: pa.RecordBatch, winnowing: _Winnowing) -> pa.RecordBatch:
    rows = []
    records = texts.drop_columns("text").to_pylist()
    for record, (hashes, anchors, positions, windows) in zip(
        records, winnowing.scan(texts["text"])
    ):
        key = (record["doc_id"], record["text_hash"])
        origins = set(record["origins"])
        positions = positions.tolist()
        windows = windows.tolist()
        for i in record["shared"]:
            start = windows[i]
            position = positions[i]
            end = windows[i + 1] - 1 + winnowing.min_words
            left = hashes[start:position]
            right = hashes[position + winnowing.anchor_words : end]
            context = b"".join([left, anchors[i : i + 1], right])
            rows.append(
                (*key, int(anchors[i]), i in origins, start, position - start, context)
            )
    names = *TEXT_KEY, "anchor", "is_origin", "start", "before", "stretch"
    types = "int64", "int32", "int64", "bool", "int32", "int32", "binary"
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(zip(names, types)))
    )


def _extend_seeds(seeds: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Extend each later occurrence of an anchor against its first occurrence."""

    def extend(batches):
        return (_extend_batch(batch, winnowing) for batch in batches)

    origins = seeds.filter("is_origin").select(
        "anchor",
        *(
            F.col(name).alias(f"origin_{name}")
            for name in ("doc_id", "before", "stretch")
        ),
    )
    pairs = seeds.filter("NOT is_origin").join(origins, "anchor")
    return checkpoint_and_clean_shuffle(pairs.mapInArrow(extend, EXTENDED_SEED_SCHEMA))


class _Stretches:
    """A batch of seed contexts flattened into one array of hashes."""

    def __init__(self, contexts: pa.Array, anchor_offsets: pa.Array):
        data, byte_offsets = flatten_to_bytes(contexts)
        self.hashes = np.frombuffer(data, np.uint64)
        self.starts = byte_offsets[:-1] // 8
        self.ends = byte_offsets[1:] // 8
        self.anchors = self.starts + anchor_offsets.to_numpy()

    def room(self, direction: int) -> np.ndarray:
        return (
            self.ends - self.anchors - 1
            if direction > 0
            else self.anchors - self.starts
        )

    def agreement(self, other: "_Stretches", direction: int) -> np.ndarray:
        """Count each context's consecutive words matching `other`, outward from the anchor."""
        max_lengths = np.minimum(self.room(direction), other.room(direction))
        lengths = np.zeros_like(max_lengths)
        active = np.arange(len(max_lengths))
        for distance in range(1, max_lengths.max(initial=0) + 1):
            active = active[max_lengths[active] >= distance]
            hashes = self.hashes[self.anchors[active] + direction * distance]
            active = active[
                hashes == other.hashes[other.anchors[active] + direction * distance]
            ]
            lengths[active] = distance
        return lengths


def _extend_batch(pairs: pa.RecordBatch, winnowing: _Winnowing) -> pa.RecordBatch:
    contexts = _Stretches(pairs["stretch"], pairs["before"])
    origins = _Stretches(pairs["origin_stretch"], pairs["origin_before"])
    match_start = contexts.anchors - contexts.agreement(origins, -1)
    match_end = contexts.anchors + contexts.agreement(origins, +1) + 1
    width = winnowing.grams_per_window
    doc_offset = pairs["start"].to_numpy() - contexts.starts
    is_later_doc = pairs["origin_doc_id"].to_numpy() < pairs["doc_id"].to_numpy()

    seed_idx, windows = expand_ranges(contexts.starts, contexts.ends - width + 1)
    is_unmatched = (windows < match_start[seed_idx]) | (
        windows + width > match_end[seed_idx]
    )
    seed_idx = seed_idx[is_unmatched]
    windows = windows[is_unmatched]
    list_offsets = lengths_to_offsets(
        np.bincount(seed_idx, minlength=len(pairs))
    ).astype(np.int32)
    fingerprints = rolling_hashes(contexts.hashes, width)[windows].view(np.int64)
    starts = (windows + doc_offset[seed_idx]).astype(np.int32)
    return pa.record_batch(
        {
            **{name: pairs[name] for name in TEXT_KEY},
            "is_repeat": is_later_doc & (match_end - match_start >= width),
            "start": (match_start + doc_offset).astype(np.int32),
            "end": (match_end + doc_offset + winnowing.anchor_words - 1).astype(
                np.int32
            ),
            "open_windows": pa.ListArray.from_arrays(list_offsets, fingerprints),
            "open_starts": pa.ListArray.from_arrays(list_offsets, starts),
        }
    )


def _find_duplicate_spans(extended_seeds: DataFrame, min_words: int) -> DataFrame:
    """Collect each text's duplicate `spans`.

    These come from extended seeds and from unmatched windows that occur in an earlier document.
    """
    zipped = F.inline(F.arrays_zip("open_windows", "open_starts")).alias(
        "window", "start"
    )
    windows = extended_seeds.select(*TEXT_KEY, zipped)
    doc_id_ranges = windows.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_windows = doc_id_ranges.filter("first_id < last_id")
    duplicates = skew_join(windows, shared_windows, ["window"]).filter(
        "first_id < doc_id"
    )
    spans = duplicates.select(
        *TEXT_KEY, "start", (F.col("start") + min_words).alias("end")
    ).union(extended_seeds.filter("is_repeat").select(*TEXT_KEY, "start", "end"))
    spans_agg = F.collect_set(F.struct("start", "end")).alias("spans")
    return checkpoint_and_clean_shuffle(spans.groupBy(*TEXT_KEY).agg(spans_agg))


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> Iterator[tuple]:
    columns = texts.cast(pa.large_binary()), starts, ends
    for text, span_starts, span_ends in zip(
        *(column.to_pylist() for column in columns)
    ):
        if not span_starts:
            yield text, len((text or b"").split()), 0, []
            continue
        words, spans = _WORD_AND_SPACE.findall(text), merge_spans(
            zip(span_starts, span_ends)
        )
        offsets = [0, *(offset for span in spans for offset in span), len(words)]
        remaining = [
            word
            for start, end in zip(offsets[::2], offsets[1::2])
            for word in words[start:end]
        ]
        yield b"".join(remaining).rstrip(), len(words), len(words) - len(
            remaining
        ), spans
