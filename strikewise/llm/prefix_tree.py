"""Task-local set similarity join using a path-compressed trie with batched probes."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np


class OrderedSets:
    """Token sets, each sorted in ascending global token order.

    `sizes` holds the full set sizes. Tokens unique to one set may be omitted from the input, and
    any that remain are dropped here, since they affect a set's size but never an overlap.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, sizes: np.ndarray):
        _, token_ids, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[token_ids] > 1
        ranks = (np.cumsum(frequencies > 1) - 1)[token_ids[is_shared]]
        set_ids = np.repeat(np.arange(len(sizes)), lengths)[is_shared]

        self.sizes = sizes
        self.lengths = np.bincount(set_ids, minlength=len(sizes))
        self._ends = np.cumsum(self.lengths)
        self.paths = np.split(ranks, self._ends[:-1])
        self._places = (set_ids << 32) | ranks
        self._bits = np.zeros(
            (len(sizes), np.count_nonzero(frequencies > 1) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(self._bits, (set_ids, ranks // 64), _bit_mask(ranks))

    def count_held(self, set_ids: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Count how many of the edge's tokens each given set contains."""
        first_word = edge[0] // 64
        last_word = edge[-1] // 64
        mask = np.zeros(last_word - first_word + 1, np.uint64)
        np.bitwise_or.at(mask, edge // 64 - first_word, _bit_mask(edge))
        return np.bitwise_count(
            self._bits[set_ids, first_word : last_word + 1] & mask
        ).sum(1, dtype=np.int64)

    def count_after(self, set_ids: np.ndarray, token: int) -> np.ndarray:
        """Count the tokens in each given set that sort after `token`."""
        return self._ends[set_ids] - np.searchsorted(
            self._places, (set_ids << 32) | token, "right"
        )


class PrefixTree:
    """A trie that indexes the sets listed in `stored`.

    The sets are sorted lexicographically, so each node is a contiguous range of sets. Its edge runs
    from the parent's depth to the length of their common prefix. Each set has its own leaf.
    """

    def __init__(self, sets: OrderedSets, stored: np.ndarray):
        self._sets = sets
        self._leaves = np.array(
            sorted(stored, key=lambda i: sets.paths[i].astype(">u4").tobytes())
        )
        self._paths = [sets.paths[leaf] for leaf in self._leaves]
        self._common = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], np.int64
        )

    def matches(
        self, probes: np.ndarray, threshold: Fraction, cluster_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (indexed set, probes, overlaps) for matches that meet the Jaccard threshold.

        A probe's overlap with an edge is computed once for the whole subtree. A probe is pruned
        when it or the subtree has too few tokens left to meet the threshold. Sets in the same
        cluster are not compared, and the caller may merge clusters in `cluster_ids` between yields.
        """
        if not (len(self._leaves) and len(probes)):
            return
        sets, leaves = self._sets, self._leaves
        stack = [
            (0, len(leaves), 0, probes, np.zeros_like(probes), sets.lengths[probes])
        ]
        while stack:
            start, end, depth, active, overlaps, remaining = stack.pop()
            subtree = leaves[start:end]
            max_overlaps = overlaps + np.minimum(
                remaining, sets.lengths[subtree].max() - depth
            )
            is_candidate = _meets_threshold(
                max_overlaps, sets.sizes[active] + sets.sizes[subtree].min(), threshold
            )
            if (cluster_ids[subtree] == cluster_ids[subtree[0]]).all():
                is_candidate &= cluster_ids[active] != cluster_ids[subtree[0]]
            if not is_candidate.any():
                continue
            active, overlaps, remaining = (
                active[is_candidate],
                overlaps[is_candidate],
                remaining[is_candidate],
            )

            prefix_lengths = self._common[start : end - 1]
            edge = self._paths[start][
                depth : prefix_lengths.min() if prefix_lengths.size else None
            ]
            if edge.size:
                overlaps = overlaps + sets.count_held(active, edge)
            if prefix_lengths.size:
                depth += edge.size
                remaining = (
                    sets.count_after(active, edge[-1]) if edge.size else remaining
                )
                split_points = (
                    start + 1 + np.flatnonzero(prefix_lengths == depth)
                ).tolist()
                children = pairwise([start, *split_points, end])
                stack += [
                    (*child, depth, active, overlaps, remaining) for child in children
                ]
            else:
                is_match = _meets_threshold(
                    overlaps, sets.sizes[active] + sets.sizes[subtree[0]], threshold
                )
                if is_match.any():
                    yield subtree[0], active[is_match], overlaps[is_match]


def _meets_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator
        >= (summed_sizes - overlaps) * threshold.numerator
    )


def _bit_mask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks % 64).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if mismatches.size else min_length
