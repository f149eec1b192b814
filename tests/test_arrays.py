"""Tests for traversal of array-backed decision trees."""

import numpy as np
import pandas as pd
import pytest

from strikewise.learning.arrays import (
    MAX_SPLITS,
    build_top_split_tables,
    prune_trees,
    traverse_trees,
    map_leaves_to_pruned_nodes,
    iter_leaves_by_tree,
    build_tree_arrays,
    count_subtree_splits,
)


def test_leaf_mapping_matches_pruned_tree_traversal_at_each_depth():
    rng = np.random.default_rng(1)
    node_numbers = [1]
    nodes = []
    for node_no in node_numbers:
        is_split = node_no < 8 or (node_no < 512 and rng.random() < 0.6)
        node_numbers += [2 * node_no, 2 * node_no + 1] if is_split else []
        nodes.append(
            (0, 0, node_no, rng.integers(9) if is_split else None, *rng.random(4))
        )
    columns = [
        "model",
        "tree_no",
        "node_no",
        "feature_no",
        "threshold",
        "leaf_a",
        "leaf_b",
        "leaf_c",
    ]
    trees = build_tree_arrays(pd.DataFrame(nodes, columns=columns))
    trees = trees._replace(votes=trees.votes[:, 1:])
    root = np.array([0])
    features = rng.random((500, 9))
    rows = np.arange(500)
    leaves = traverse_trees(trees, features, rows, np.zeros_like(rows), 30)
    for depth in (1, 3, 6, 30):
        pruned = prune_trees(trees, root, depth)
        node_indices = np.zeros_like(rows)
        for _ in range(depth):
            goes_right = (
                features[rows, pruned.feature[node_indices]]
                > pruned.threshold[node_indices]
            )
            node_indices = pruned.children[node_indices, goes_right.astype(int)]
        assert (
            map_leaves_to_pruned_nodes(trees, root, depth)[leaves].tolist()
            == node_indices.tolist()
        )


@pytest.mark.parametrize("split_share", [0, 0.5, 0.85])
def test_top_split_lookup_matches_full_traversal(split_share):
    rng, nodes = np.random.default_rng(2), []
    values = [-np.inf, -0.0, 0.0, np.inf, *rng.normal(size=20)]
    for tree_no in range(70):
        for node_no in (node_numbers := [1]):
            is_split = node_no < 1024 and rng.random() < split_share
            node_numbers += [
                2 * node_no + side for side in (0, 1) if is_split and rng.random() < 0.9
            ]
            feature = rng.integers(9) if is_split else None
            nodes.append((0, tree_no, node_no, feature, rng.choice(values)))
    nodes_pdf = pd.DataFrame(
        nodes, columns=["model", "tree_no", "node_no", "feature_no", "threshold"]
    )
    trees = build_tree_arrays(nodes_pdf.astype({"feature_no": float}))
    roots = np.flatnonzero(nodes_pdf.node_no == 1)
    features = rng.choice([np.nan, *values], (2500, 9))
    rows = np.arange(2500)
    leaves_by_tree = iter_leaves_by_tree(
        trees,
        build_top_split_tables(trees, roots, count_subtree_splits(trees, roots)),
        features,
    )
    for root, leaves in zip(roots, leaves_by_tree, strict=True):
        expected = traverse_trees(
            trees, features, rows, np.full_like(rows, root), MAX_SPLITS
        )
        assert leaves.tolist() == expected.tolist()
