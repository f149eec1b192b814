"""Vectorized traversal of stored trees for a batch of rows within a single task.

This module is pickled by value with each task, so executors need its third-party dependencies but
not this package. It must therefore not import anything else from the package.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_SPLIT = -1
# Node numbers double at each level, so this is the maximum depth that fits in a 64-bit integer.
MAX_SPLITS = 62
NODE_KEY = ["model", "tree_no", "node_no"]
# Sized so that a double represents each exit bitmask exactly and `TopSplitTables` fit in CPU cache.
MOST_EXITS = 53
TREES_PER_CROWN = 32
ROWS_PER_LOOKUP = 1024


class TreeArrays(NamedTuple):
    """Tree nodes as parallel arrays. Both `children` of a terminal node point to the node itself."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    votes: np.ndarray


class TopSplitTables(NamedTuple):
    """Lookup tables that evaluate the top splits of a group of trees with one lookup per feature.

    `exits` has one row per tree, listing the nodes just below its top splits from right to left.
    `is_whole` marks trees whose exits are all terminal. Each table holds a feature index, its sorted
    thresholds, and per-tree bitmasks indexed by the number of thresholds a value exceeds. A bitmask
    marks the exits still reachable after branching right. A row takes the leftmost remaining exit.
    """

    tables: list[tuple[int, np.ndarray, np.ndarray]]
    exits: np.ndarray
    is_whole: np.ndarray


def to_matrix(features: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert a NumPy array to an Arrow column with one flattened list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, values[0].size), values.ravel()
    )


def build_tree_arrays(nodes: pd.DataFrame) -> TreeArrays:
    """Convert a node table to arrays, appending a zero-vote sentinel to represent missing nodes.

    A leaf's `votes` entry is a vote count of 1 followed by the values of its `leaf_` columns.
    """
    node_keys = pd.MultiIndex.from_frame(nodes[NODE_KEY])
    is_leaf = nodes.feature_no.isna().to_numpy()
    sentinel = len(nodes)
    children = np.full((sentinel + 1, 2), sentinel)
    for side in (0, 1):
        child_keys = pd.MultiIndex.from_arrays(
            [nodes.model, nodes.tree_no, 2 * nodes.node_no + side]
        )
        child_idx = node_keys.get_indexer(child_keys)
        children[:sentinel, side] = np.select(
            [is_leaf, child_idx < 0], [nodes.index, sentinel], child_idx
        )
    votes = np.column_stack([is_leaf, nodes.filter(like="leaf_").to_numpy(float)])
    return TreeArrays(
        feature=np.append(nodes.feature_no.fillna(NO_SPLIT).to_numpy(int), NO_SPLIT),
        threshold=np.append(nodes.threshold.to_numpy(float), 0.0),
        children=children,
        votes=np.vstack([votes, np.zeros(votes.shape[1])]),
    )


def traverse_trees(
    trees: TreeArrays,
    features: np.ndarray,
    row_idx: np.ndarray,
    nodes: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Descend up to `max_steps` levels from each row's start node and return the nodes reached."""
    end_nodes = nodes.copy()
    active_idx = np.arange(len(nodes))
    row_offsets = row_idx * features.shape[1]
    for _ in range(max_steps):
        feature_idx = trees.feature.take(nodes)
        is_split = feature_idx != NO_SPLIT
        # Most paths end well before the maximum depth, so drop finished rows once half are done.
        if np.count_nonzero(is_split) <= len(nodes) // 2:
            end_nodes[active_idx], pending = nodes, np.flatnonzero(is_split)
            if not len(pending):
                return end_nodes
            active_idx = active_idx.take(pending)
            nodes = nodes.take(pending)
            feature_idx = feature_idx.take(pending)
            row_offsets = row_offsets.take(pending)
        goes_left = features.take(row_offsets + feature_idx) <= trees.threshold.take(
            nodes
        )
        nodes = trees.children.take(2 * nodes + ~goes_left)
    end_nodes[active_idx] = nodes
    return end_nodes


def count_subtree_splits(trees: TreeArrays, roots: np.ndarray) -> np.ndarray:
    """Count the splits in the subtree rooted at each node."""
    counts = np.zeros(len(trees.feature), np.int64)
    levels = []
    while len(roots := roots[trees.feature[roots] != NO_SPLIT]):
        levels.append(roots)
        roots = trees.children[roots].ravel()
    for nodes in reversed(levels):
        counts[nodes] = 1 + counts[trees.children[nodes]].sum(axis=1)
    return counts


def build_top_split_tables(
    trees: TreeArrays, roots: np.ndarray, split_counts: np.ndarray
) -> list[tuple]:
    """Build `TopSplitTables` as plain tuples, expanding the subtrees with the most splits first."""
    offsets = range(0, len(roots), TREES_PER_CROWN)
    return [
        tuple(
            _build_top_split_group(trees, roots[i : i + TREES_PER_CROWN], split_counts)
        )
        for i in offsets
    ]


def _build_top_split_group(
    trees: TreeArrays, roots: np.ndarray, split_counts: np.ndarray
) -> TopSplitTables:
    exits = roots.repeat(MOST_EXITS).reshape(len(roots), -1)
    splits = []
    for tree_id, root in enumerate(roots):
        frontier, expanded = [root], []
        while (
            len(frontier) < MOST_EXITS
            and split_counts[frontier[idx := split_counts[frontier].argmax()]]
        ):
            expanded.append(frontier[idx])
            frontier[idx : idx + 1] = trees.children[frontier[idx], ::-1].tolist()
        exits[tree_id, : len(frontier)] = frontier
        # Missing children share one sentinel node, so locate a split's exits by counting.
        widths, offsets = {}, {root: 0}
        for node in reversed(expanded):
            widths[node] = sum(widths.get(child, 1) for child in trees.children[node])
        for node in expanded:
            left, right = trees.children[node]
            offsets[right], offsets[left] = offsets[node], offsets[node] + widths.get(
                right, 1
            )
            splits.append(
                (node, tree_id, ~((2 ** widths.get(left, 1) - 1) << offsets[left]))
            )

    nodes, tree_ids, masks = np.array(splits, np.int64).reshape(-1, 3).T
    tables = []
    for feature in np.unique(trees.feature[nodes]):
        uses_feature = trees.feature[nodes] == feature
        thresholds, threshold_idx = np.unique(
            trees.threshold[nodes[uses_feature]], return_inverse=True
        )
        mask_table = np.full((len(thresholds) + 1, len(roots)), -1, np.int64)
        np.bitwise_and.at(
            mask_table, (threshold_idx + 1, tree_ids[uses_feature]), masks[uses_feature]
        )
        mask_table[0] = 2 ** (np.bincount(tree_ids, minlength=len(roots)) + 1) - 1
        tables.append((feature, thresholds, np.bitwise_and.accumulate(mask_table)))
    return TopSplitTables(tables, exits, split_counts[roots] < MOST_EXITS)


def iter_leaves_by_tree(
    trees: TreeArrays, split_tables: Sequence[tuple], features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each row's leaf, tree by tree, looking up the top splits and traversing the rest."""
    row_idx = np.arange(len(features))
    columns = np.ascontiguousarray(features.T)
    for tables, exits, is_whole in split_tables:
        binned = [
            (masks, thresholds.searchsorted(columns[feature]))
            for feature, thresholds, masks in tables
        ]
        exit_idx = np.zeros((len(exits), len(row_idx)), np.int64)
        for start in range(0, len(row_idx) if tables else 0, ROWS_PER_LOOKUP):
            batch = slice(start, start + ROWS_PER_LOOKUP)
            lookups = (masks.take(bins[batch], axis=0) for masks, bins in binned)
            reachable = next(lookups)
            for lookup in lookups:
                reachable &= lookup
            # The exponent of a double gives the position of the highest set bit.
            exit_idx[:, batch] = (
                (reachable.astype(np.float64).view(np.int64) >> 52) - 1023
            ).T
        for tree_exits, positions, all_terminal in zip(
            exits, exit_idx, is_whole, strict=True
        ):
            nodes = tree_exits.take(positions)
            yield (
                nodes
                if all_terminal
                else traverse_trees(trees, features, row_idx, nodes, MAX_SPLITS)
            )


def prune_trees(trees: TreeArrays, roots: np.ndarray, max_depth: int) -> TreeArrays:
    """Prune trees to `max_depth`. Like MLlib, merge sibling leaves that predict the same class."""
    is_leaf = trees.feature == NO_SPLIT
    predictions = trees.votes.argmax(axis=1)
    levels = [roots]
    for _ in range(max_depth):
        levels.append(trees.children[levels[-1][~is_leaf[levels[-1]]]].ravel())
    is_leaf[levels.pop()] = True
    for nodes in reversed(levels):
        left, right = trees.children[nodes].T
        is_leaf[nodes] |= (
            is_leaf[left] & is_leaf[right] & (predictions[left] == predictions[right])
        )
    children = np.where(
        is_leaf[:, None], np.arange(len(is_leaf))[:, None], trees.children
    )
    return trees._replace(
        feature=np.where(is_leaf, NO_SPLIT, trees.feature), children=children
    )


def map_leaves_to_pruned_nodes(
    trees: TreeArrays, roots: np.ndarray, max_depth: int
) -> np.ndarray:
    """Map each leaf to the node where its path terminates after `prune_trees`."""
    is_terminal = prune_trees(trees, roots, max_depth).feature == NO_SPLIT
    end_nodes = np.arange(len(is_terminal))
    level = roots
    while len(level := level[trees.feature[level] != NO_SPLIT]):
        ancestors = end_nodes[level].repeat(2)
        level = trees.children[level].ravel()
        end_nodes[level] = np.where(is_terminal[ancestors], ancestors, level)
    return end_nodes
