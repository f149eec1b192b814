"""Scoring with random forests stored as tables, one row per node.

A tree's root is node 1. From node n, a row goes to 2n if its `feature` is at most `threshold` and
to 2n + 1 otherwise. A node with a null feature is a leaf and votes with its three class
probabilities. A traversal that reaches a missing or invalid node contributes no vote.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from strikewise.domain import FEATURES, LEAF_PROBABILITIES, PROBABILITIES
from strikewise.functions.options import most_likely_bucket
from strikewise.functions.parsing import finite_or_null
from strikewise.learning.arrays import (
    MAX_SPLITS,
    NODE_KEY,
    TreeArrays,
    to_list_array,
    to_matrix,
    build_top_split_tables,
    traverse_trees,
    iter_leaves_by_tree,
    build_tree_arrays,
    count_subtree_splits,
)
from strikewise.operators.backtest import fill_missing_strategies
from strikewise.operators.features import feature_array, is_complete
from strikewise.runtime import Lookup, fits_broadcast, join_lookup, materialize

# Row and node blocks are each about 32 MB. Equal sizes minimize total data replication.
ROWS_PER_BLOCK, NODES_PER_BLOCK = 200_000, 400_000
# Table lookups have a fixed cost, so forests with fewer rows in a batch are traversed together.
MIN_ROWS_FOR_SPLIT_TABLES = 500
BLOCK_PAIR_KEY = ("model", "row_block", "tree_block")
PARTIAL_VOTES_SCHEMA = pa.schema(
    [
        ("row_no", pa.int64()),
        *((name, pa.float64()) for name in ("votes", *LEAF_PROBABILITIES)),
    ]
)


class StoredForests:
    """Predictor backed by a node table, with one forest per `model_key` value.

    Forests small enough to broadcast are applied in Arrow batches without shuffling the rows.
    Larger ones stay in a DataFrame, and blocks of trees are cogrouped with blocks of rows.
    """

    def __init__(self, nodes: DataFrame, model_key: Sequence[str] = ("strategy",)):
        self._model_key = model_key
        valid_nodes = _filter_valid_nodes(nodes, model_key)
        if fits_broadcast(valid_nodes):
            vote_udf = _build_broadcast_vote_udf(valid_nodes)
            self._with_tally = lambda rows: rows.withColumn(
                "tally", vote_udf("model", "features")
            )
        else:
            self._with_tally = partial(
                _aggregate_votes_by_block, nodes=_assign_tree_blocks(valid_nodes)
            )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Score each row with its forest, adding `votes`, mean class probabilities and `prediction`.

        Rows with incomplete features or no votes get a `votes` of 0 and nulls in the other outputs.
        """
        model = F.when(is_complete(), F.concat_ws("/", *self._model_key))
        scored_df = self._with_tally(
            rows.withColumns({"model": model, "features": feature_array()})
        )
        votes, *prob_sums = (
            F.col("tally")[i] for i in range(1 + len(LEAF_PROBABILITIES))
        )
        probs = [F.try_divide(total, votes) for total in prob_sums]
        return scored_df.select(
            *rows.columns,
            F.coalesce(votes.cast("int"), F.lit(0)).alias("votes"),
            *(
                prob.alias(name)
                for name, prob in zip(PROBABILITIES, probs, strict=True)
            ),
            most_likely_bucket(*probs).alias("prediction"),
        )


def _filter_valid_nodes(nodes: DataFrame, model_key: Sequence[str]) -> DataFrame:
    """Keep leaves and valid split nodes, replacing `feature` with its index, `feature_no`."""
    feature_pos = F.array_position(F.lit(list(FEATURES)), F.col("feature"))
    has_threshold = F.col("threshold").isNotNull() & ~F.isnan("threshold")
    is_valid_split = (
        (feature_pos > 0) & has_threshold & (F.col("node_no") < 2**MAX_SPLITS)
    )
    return nodes.where(
        (F.col("node_no") >= 1) & (F.isnull("feature") | is_valid_split)
    ).select(
        F.concat_ws("/", *model_key).alias("model"),
        "tree_no",
        "node_no",
        (feature_pos - 1).cast("int").alias("feature_no"),
        "threshold",
        *(
            F.coalesce(finite_or_null(F.col(name)), F.lit(0.0)).alias(name)
            for name in LEAF_PROBABILITIES
        ),
    )


def _build_broadcast_vote_udf(valid_nodes: DataFrame) -> Callable[[str, str], Column]:
    """Build a UDF mapping a row's model and features to its vote count and class probability sums."""
    table = valid_nodes.toArrow()
    model_names = table["model"].unique()
    model_ids = pc.index_in(table["model"], model_names).to_numpy()
    nodes = (
        table.to_pandas()
        .assign(model=model_ids)
        .sort_values(NODE_KEY, ignore_index=True)
    )
    roots = nodes[nodes.node_no == 1]
    # Rows with no matching forest map to an extra placeholder model with no trees.
    forest_sizes = np.bincount(roots.model, minlength=len(model_names) + 1)
    tree_arrays = build_tree_arrays(nodes)
    root_idx = roots.index.to_numpy()
    split_counts = count_subtree_splits(tree_arrays, root_idx)
    top_splits = [
        build_top_split_tables(tree_arrays, idx, split_counts)
        for idx in np.split(root_idx, forest_sizes.cumsum()[:-1])
    ]
    # Broadcast only plain arrays so that executors can deserialize them without this package.
    broadcast_forests = valid_nodes.sparkSession.sparkContext.broadcast(
        (model_names, forest_sizes, root_idx, tuple(tree_arrays), top_splits)
    )

    @F.arrow_udf("array<double>")
    def sum_votes(models: pa.Array, features: pa.Array) -> pa.Array:
        known_models, tree_counts, all_roots, arrays, split_tables = (
            broadcast_forests.value
        )
        trees = TreeArrays(*arrays)
        matrix = to_matrix(features)
        row_model_ids = (
            pc.index_in(models, known_models).fill_null(len(known_models)).to_numpy()
        )
        first_root = (tree_counts.cumsum() - tree_counts)[row_model_ids]
        tree_count = tree_counts[row_model_ids]
        vote_sums = np.zeros((len(models), trees.votes.shape[1]))
        for model_id in np.flatnonzero(
            np.bincount(row_model_ids) >= MIN_ROWS_FOR_SPLIT_TABLES
        ):
            model_rows = np.flatnonzero(row_model_ids == model_id)
            model_sums = vote_sums[model_rows]
            for leaves in iter_leaves_by_tree(
                trees, split_tables[model_id], matrix[model_rows]
            ):
                model_sums += trees.votes.take(leaves, axis=0)
            vote_sums[model_rows], tree_count[model_rows] = model_sums, 0
        for tree_id in range(tree_count.max()):
            row_idx = np.flatnonzero(tree_count > tree_id)
            start_nodes = all_roots[first_root[row_idx] + tree_id]
            vote_sums[row_idx] += trees.votes[
                traverse_trees(trees, matrix, row_idx, start_nodes, MAX_SPLITS)
            ]
        return to_list_array(vote_sums)

    # Mark as nondeterministic so Spark does not inline it into a later filter and score rows twice.
    return sum_votes.asNondeterministic()


def _assign_tree_blocks(valid_nodes: DataFrame) -> DataFrame:
    """Hash each forest's trees into `tree_blocks` blocks, keeping trees intact, and materialize."""
    num_blocks = F.ceil(F.count("*") / NODES_PER_BLOCK)
    block_counts_df = valid_nodes.groupBy("model").agg(num_blocks.alias("tree_blocks"))
    tree_block = F.pmod(F.xxhash64("tree_no"), "tree_blocks")
    return materialize(
        join_lookup(valid_nodes, block_counts_df, ["model"]).withColumn(
            "tree_block", tree_block
        )
    )


def _aggregate_votes_by_block(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add `tally`, the vote count and three class probability sums, for forests of any size.

    Each of a model's row blocks is cogrouped with each of its tree blocks, and one task traverses
    those trees from root to leaf. The number of shuffles is therefore independent of tree depth,
    rows are replicated per tree block rather than per tree, and models with more rows get more
    blocks, which limits skew.
    """

    def score_block(block_rows: pa.Table, block_nodes: pa.Table) -> pa.Table:
        if not len(block_rows) or not len(block_nodes):
            return PARTIAL_VOTES_SCHEMA.empty_table()
        nodes_pdf = block_nodes.to_pandas()
        matrix = to_matrix(block_rows["features"].combine_chunks())
        trees = build_tree_arrays(nodes_pdf)
        row_idx = np.arange(len(block_rows))
        vote_sums = np.zeros((len(block_rows), trees.votes.shape[1]))
        for root in nodes_pdf[nodes_pdf.node_no == 1].sort_values("tree_no").index:
            start_nodes = np.full_like(row_idx, root)
            vote_sums += trees.votes[
                traverse_trees(trees, matrix, row_idx, start_nodes, MAX_SPLITS)
            ]
        return pa.table(
            [block_rows["row_no"], *vote_sums.T], schema=PARTIAL_VOTES_SCHEMA
        )

    def explode_block_ids(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1)).alias(name)

    indexed_df = materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))
    row_blocks = F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("row_blocks")
    tree_blocks_df = nodes.select("model", "tree_blocks").distinct()
    block_counts = Lookup(
        indexed_df.groupBy("model").agg(row_blocks).join(tree_blocks_df, "model"),
        ["model"],
    )

    row_block = F.pmod(F.xxhash64("row_no"), "row_blocks").alias("row_block")
    replicated_rows = block_counts.join_to(
        indexed_df.select("model", "row_no", "features"), "inner"
    ).select("model", row_block, explode_block_ids("tree_block"), "row_no", "features")
    base_nodes = nodes.drop("tree_blocks")
    replicated_nodes = block_counts.join_to(base_nodes, "inner").select(
        explode_block_ids("row_block"), *base_nodes.columns
    )
    block_pairs = replicated_rows.groupBy(*BLOCK_PAIR_KEY).cogroup(
        replicated_nodes.groupBy(*BLOCK_PAIR_KEY)
    )
    vote_sums_df = (
        block_pairs.applyInArrow(score_block, from_arrow_schema(PARTIAL_VOTES_SCHEMA))
        .groupBy("row_no")
        .agg(F.array(*map(F.sum, PARTIAL_VOTES_SCHEMA.names[1:])).alias("tally"))
    )
    return indexed_df.join(vote_sums_df, "row_no", "left")


def check_forest_integrity(nodes: DataFrame) -> DataFrame:
    """Count the stored `trees`, `nodes` and `broken_trees` for each strategy.

    A tree is broken, and may fail to vote, if its root or a child of a split is missing or invalid.
    """
    tree_key = ["model", "tree_no"]
    valid_nodes = _filter_valid_nodes(nodes, ["strategy"])
    trees_df = nodes.groupBy(F.col("strategy").alias("model"), "tree_no").count()
    child_node_no = F.explode(
        F.array(2 * F.col("node_no"), 2 * F.col("node_no") + 1)
    ).alias("node_no")
    missing_counts_df = (
        valid_nodes.where(F.isnotnull("feature_no"))
        .select(*tree_key, child_node_no)
        .unionByName(trees_df.select(*tree_key, F.lit(1).alias("node_no")))
        .join(valid_nodes, NODE_KEY, "anti")
        .groupBy(tree_key)
        .agg(F.count("*").alias("gaps"))
    )
    return fill_missing_strategies(
        trees_df.join(missing_counts_df, tree_key, "left")
        .groupBy(F.col("model").alias("strategy"))
        .agg(
            F.count("*").alias("trees"),
            F.sum("count").alias("nodes"),
            F.count("gaps").alias("broken_trees"),
        )
    )
