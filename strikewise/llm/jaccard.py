"""Exact Jaccard similarity self-join over word n-gram (shingle) sets, using prefix trees.

1. Deduplicate documents with identical shingle sets.
2. Prune sets that have too many unshared shingles to reach the threshold. Sampling a range of the
   hash space is enough to prune most sets, so most shingles are never shuffled.
3. Count the shingles of the remaining sets and sort them into one global order, rarest first.
4. Apply prefix filtering: similar sets share a shingle in their prefixes. Each set is grouped by
   the leader of each prefix shingle (the first set containing it), so near-duplicates fall into a
   few groups rather than one group per shingle.
5. Self-join each group with a prefix tree (`prefix_tree`), in tiles of bounded size.

Shingles are compared by 57-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikewise.llm.components import connected_components
from strikewise.llm.prefix_tree import OrderedSets, PrefixTree
from strikewise.llm.tables import checkpoint_and_clean_shuffle
from strikewise.llm.words import (
    LOWER_CASE,
    rolling_hashes,
    sorted_distinct,
    split_words,
    make_text_udf,
)
from strikewise.runtime import Lookup, join_lookup, skew_join

# The bits above a shingle's hash store its frequency bucket, so that rare shingles sort first.
HASH_BITS = 57
# Approximate maximum number of sets per block, regardless of how small the sets are.
BLOCK_SETS = 1024
# Approximate number of sets per group replicated to every block to connect components across blocks.
PIVOTS_PER_GROUP = 16
TILE_KEY = ("leader", "probe_block", "stored_block")


@dataclass(frozen=True)
class SimilaritySettings:
    """Match criteria: two documents match if their shingle sets have a Jaccard index >= `threshold`.

    A-Z are lowercased, and words are split on ASCII whitespace. A text of fewer than
    `shingle_words` words yields one shingle. A null or wordless text yields none and never matches.
    `block_shingles` limits the shingles on each side of a task's join; it does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 2**19

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.block_shingles) < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Only edges that merge two connected components are searched for, so the cost of a large cluster
    of near-duplicates is roughly linear in its size. Rows with the same id share a component. A row
    with a null id never matches and has a null component. Texts are compared on all their shingles,
    regardless of length. Other columns are ignored, and empty input produces empty output.
    """
    sketches = _build_sketches(docs, similarity)
    components = _find_components(docs, sketches, similarity)
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    For duplicate ids, the row whose text sorts first is kept. All rows with a null id are kept.
    """
    sketches = _build_sketches(docs, similarity)
    duplicates = _find_components(docs, sketches, similarity).select("doc_id")
    non_unique_ids = (
        sketches.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    tied_ids = Lookup(
        non_unique_ids.join(duplicates, "doc_id", "anti").select("doc_id"), ["doc_id"]
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    unique_docs = join_lookup(
        rows, duplicates.union(tied_ids.table), ["doc_id"], "anti"
    ).select("row.*")
    if tied_ids.is_empty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    first_rows = (
        tied_ids.join_to(rows, "semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return unique_docs.union(first_rows.select("row.*"))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return all matching pairs of distinct sets as `left_id` < `right_id` and their `jaccard` index.

    Each set is represented by its smallest document id. Documents with an identical set are paired
    only with that representative, with an index of 1.0.
    """
    sketches = _build_sketches(docs, similarity)
    sets = _ordered_sets(docs, sketches, similarity)
    members = _assign_groups(sets, similarity).withColumn("component", F.col("doc_id"))

    def join_tile(tile):
        return _tile_pairs(tile, similarity.ratio)

    tiles = _with_shingles(_cross_join_tiles(members, members), sets).groupBy(*TILE_KEY)
    pairs = tiles.applyInArrow(
        join_tile, "left_id bigint, right_id bigint, jaccard double"
    )
    return pairs.union(
        _exact_duplicate_edges(sketches).withColumn("jaccard", F.lit(1.0))
    ).distinct()


def _find_components(
    docs: DataFrame, sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return `doc_id` and `component` for all but the smallest id in each connected component."""
    sets = _ordered_sets(docs, sketches, similarity)
    members = _assign_groups(sets, similarity)

    def join_tile(tile):
        return _tile_component_edges(tile, similarity.ratio)

    def merge_components(known_edges: DataFrame, tiles: DataFrame) -> DataFrame:
        grouped = _with_shingles(tiles, sets).groupBy(*TILE_KEY)
        edges = grouped.applyInArrow(join_tile, "left_id bigint, right_id bigint")
        return connected_components(edges.union(known_edges)).withColumnRenamed(
            "node", "doc_id"
        )

    components = merge_components(
        _exact_duplicate_edges(sketches), _self_join_tiles(members)
    )
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return components
    # A cross-block edge matters only if it merges two components, so at least one endpoint is
    # outside the group's largest component. Only those sets need to probe every block.
    labelled = multi_block_members.join(components, "doc_id", "left")
    labelled = checkpoint_and_clean_shuffle(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    probes = checkpoint_and_clean_shuffle(
        _assign_blocks(_exclude_largest_component(labelled), similarity)
    )
    return merge_components(components, _cross_join_tiles(probes, labelled))


def _shingle_sets(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each text's set fingerprint and its sorted, distinct shingle hashes."""
    words = split_words(texts, LOWER_CASE)
    padding = shingle_words - 1
    # Zero-pad each text so that a short text still yields one full shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    hashes = (
        rolling_hashes(padded, shingle_words) >> np.uint64(64 - HASH_BITS)
    ).astype(np.int64)
    for text_index, (start, end) in enumerate(words.ranges()):
        offset = start + text_index * padding
        count = max(end - start - padding, min(end - start, 1))
        shingles = sorted_distinct(hashes[offset : offset + count])
        yield xxhash.xxh3_128_digest(shingles.tobytes()), shingles


def _build_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each row's `set_id`, `size` and `sample` (its shingles within a fixed hash range)."""
    hash_cutoff = int(min(2 * (1 - similarity.ratio), 1) * 2**HASH_BITS)

    def sketch_texts(texts):
        for set_id, shingles in _shingle_sets(texts, similarity.shingle_words):
            yield set_id, len(shingles), shingles[: shingles.searchsorted(hash_cutoff)]

    sketch_udf = make_text_udf(
        sketch_texts, "set_id binary, size bigint, sample array<bigint>"
    )
    sketches = docs.select(
        F.col("doc_id").cast("long"), sketch_udf("text").alias("sketch")
    )
    return checkpoint_and_clean_shuffle(sketches.select("doc_id", "sketch.*"))


def _filter_linkable(sketches: DataFrame) -> DataFrame:
    return sketches.filter("size > 0 AND doc_id IS NOT NULL")


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    return (
        _filter_linkable(sketches)
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.min("size").alias("size"))
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return edges from each set's smallest document id to the other ids with the same set."""
    joined = skew_join(_filter_linkable(sketches), _distinct_sets(sketches), ["set_id"])
    return joined.filter("first_id < doc_id").select("first_id", "doc_id")


def _max_missing_shingles(similarity: SimilaritySettings) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a matching set."""
    max_distance = 1 - similarity.ratio
    return F.expr(f"size * {max_distance.numerator} DIV {max_distance.denominator}")


def _candidate_ids(sketches: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return the smallest document id of each set that cannot be pruned based on its sample."""
    set_hash = F.xxhash64("set_id").alias("owner")
    shingle_owners = (
        _filter_linkable(sketches)
        .select(set_hash, "sample")
        .select("owner", F.explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
    )
    unshared_counts = (
        shingle_owners.filter("owner = last_owner").groupBy("owner").count()
    )
    sets = _distinct_sets(sketches).select(
        set_hash, "size", F.col("first_id").alias("doc_id")
    )
    is_candidate = F.coalesce("count", F.lit(0)) <= _max_missing_shingles(similarity)
    return checkpoint_and_clean_shuffle(
        sets.join(unshared_counts, "owner", "left")
        .filter(is_candidate)
        .select("doc_id")
    )


def _candidate_sets(
    docs: DataFrame, sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute the candidates' full shingle sets and assign each a unique `set_no`."""

    def shingle_texts(texts):
        return _shingle_sets(texts, similarity.shingle_words)

    shingle_udf = make_text_udf(shingle_texts, "set_id binary, shingles array<bigint>")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    candidates = join_lookup(
        texts, _candidate_ids(sketches, similarity), ["doc_id"], "semi"
    )
    sets = candidates.select("doc_id", shingle_udf("text").alias("set")).select(
        "doc_id", "set.*"
    )
    deduplicated = sets.dropDuplicates(["doc_id", "set_id"])
    return checkpoint_and_clean_shuffle(
        deduplicated.select(
            F.monotonically_increasing_id().alias("set_no"), "doc_id", "shingles"
        )
    )


def _ordered_sets(
    docs: DataFrame, sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return candidate sets with their shared `shingles` in global order and prefix `leaders`."""
    sets = _candidate_sets(docs, sketches, similarity)
    postings = sets.select("set_no", F.explode("shingles").alias("shingle"))
    frequency_bucket = F.shiftleft(F.floor(F.log2("holders")), HASH_BITS)
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_no").alias("leader"))
        .filter("holders > 1")
        .select(
            "shingle", (frequency_bucket + F.col("shingle")).alias("place"), "leader"
        )
    )
    sizes = sets.select(
        "set_no", "doc_id", F.size("shingles").cast("long").alias("size")
    )
    ordered = (
        skew_join(postings, shared_shingles, ["shingle"])
        .groupBy("set_no")
        .agg(F.sort_array(F.collect_list(F.struct("place", "leader"))).alias("shared"))
        .join(sizes, "set_no")
    )
    # Shingles unique to a set come first in the global order and count toward its prefix length.
    prefix_length = (
        _max_missing_shingles(similarity) + 1 - (F.col("size") - F.size("shared"))
    ).cast("int")
    leaders = F.array_distinct(F.slice("shared.leader", 1, prefix_length)).alias(
        "leaders"
    )
    columns = (
        "set_no",
        "doc_id",
        "size",
        F.col("shared.place").alias("shingles"),
        leaders,
    )
    return checkpoint_and_clean_shuffle(
        ordered.filter(prefix_length > 0).select(*columns)
    )


def _assign_groups(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return one row per (group, set) with its assigned block, excluding singleton groups."""
    members = sets.select(
        "set_no", "doc_id", "size", F.explode("leaders").alias("leader")
    )
    return checkpoint_and_clean_shuffle(
        _assign_blocks(members, similarity).filter("members > 1")
    )


def _assign_blocks(members: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Add each group's `members` and `blocks` counts, and hash each member to a `block`."""
    total_weight = F.sum(
        F.greatest("size", F.lit(similarity.block_shingles // BLOCK_SETS))
    )
    num_blocks = F.least(F.ceil(total_weight / similarity.block_shingles), F.count("*"))
    group_counts = members.groupBy("leader").agg(
        F.count("*").alias("members"), num_blocks.alias("blocks")
    )
    with_counts = skew_join(members.drop("members", "blocks"), group_counts, ["leader"])
    return with_counts.withColumn(
        "block", F.pmod(F.xxhash64("leader", "set_no"), "blocks")
    )


def _self_join_tiles(members: DataFrame) -> DataFrame:
    """Build one self-join tile per block, replicating the group's pivots to every block."""
    is_pivot = F.pmod(F.xxhash64("set_no"), "members") < F.least(
        F.lit(PIVOTS_PER_GROUP), F.col("members") / F.col("blocks")
    )
    target_blocks = F.when(is_pivot, _block_indices("blocks")).otherwise(
        F.array("block")
    )
    return members.withColumn("probe_block", F.explode(target_blocks)).withColumns(
        {
            "stored_block": F.col("probe_block"),
            "component": F.col("doc_id"),
            "probes": F.lit(True),
            "stored": F.lit(True),
        }
    )


def _exclude_largest_component(members: DataFrame) -> DataFrame:
    component_sizes = members.groupBy("leader", "component").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    joined = skew_join(members, largest, ["leader"])
    return joined.filter("component != largest.component").drop("largest")


def _cross_join_tiles(probes: DataFrame, stored: DataFrame) -> DataFrame:
    """Build one tile for every (probe block, stored block) pair within each group."""

    def replicate(
        rows: DataFrame,
        other_side: DataFrame,
        block_col: str,
        other_block_col: str,
        is_probe: bool,
    ) -> DataFrame:
        block_counts = other_side.groupBy("leader").agg(
            F.max("blocks").alias("other_blocks")
        )
        return skew_join(rows, block_counts, ["leader"]).select(
            *("leader", "set_no", "component"),
            F.col("block").alias(block_col),
            F.explode(_block_indices("other_blocks")).alias(other_block_col),
            F.lit(is_probe).alias("probes"),
            F.lit(not is_probe).alias("stored"),
        )

    probe_rows = replicate(probes, stored, "probe_block", "stored_block", True)
    return probe_rows.unionByName(
        replicate(stored, probes, "stored_block", "probe_block", False)
    )


def _block_indices(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _with_shingles(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    assignments = tiles.select(*TILE_KEY, "set_no", "component", "probes", "stored")
    return assignments.join(sets.select("set_no", "size", "shingles"), "set_no")


def _tile_matches(
    tile: pa.Table, threshold: Fraction, components: np.ndarray
) -> Iterator[tuple]:
    tokens = pc.list_flatten(tile["shingles"])
    lengths = pc.list_value_length(tile["shingles"])
    sets = OrderedSets(tokens.to_numpy(), lengths.to_numpy(), tile["size"].to_numpy())
    stored, probes = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("stored", "probes")
    )
    return PrefixTree(sets, stored).matches(probes, threshold, components)


def _tile_component_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges linking each component to the smallest component id reachable within the tile."""
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    for stored, probes, _ in _tile_matches(tile, threshold, components):
        matched_components = np.append(components[probes], components[stored])
        components[np.isin(components, matched_components)] = matched_components.min()
    changed = components != initial_components
    return pa.table(
        {"left_id": components[changed], "right_id": initial_components[changed]}
    )


def _tile_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids = tile["component"].to_numpy()
    sizes = tile["size"].to_numpy()
    matches = [
        np.stack([np.full_like(probes, stored), probes, overlaps])
        for stored, probes, overlaps in _tile_matches(tile, threshold, ids)
    ]
    left, right, overlaps = np.hstack([np.empty((3, 0), np.int64), *matches])
    jaccard = overlaps / (sizes[left] + sizes[right] - overlaps)
    pairs = pa.table({"left_id": ids[left], "right_id": ids[right], "jaccard": jaccard})
    return pairs.filter(ids[left] < ids[right])
