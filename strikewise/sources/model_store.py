"""Model persistence, with a path convention shared by training and serving."""

import json
from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import BUCKETS, FEATURES, LEAF_PROBABILITIES, STRATEGIES
from strikewise.learning.arrays import NO_SPLIT, TreeArrays, to_matrix
from strikewise.learning.forests import Models
from strikewise.runtime import run_concurrently, union_all
from strikewise.sources.storage import read_marker, write_marker, write_table
from strikewise.sources.tables import SCHEMAS, empty_input
from strikewise.sources.versions import Versions

# Ordered feature and class names. The model itself stores only their indices.
MODEL_SIGNATURE = {"features": list(FEATURES), "classes": list(BUCKETS)}
# The subset of MLlib's persistence schema that describes a tree node.
SAVED_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id int, leftChild int, rightChild int, impurityStats array<double>,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>>>"""


class MissingModelError(FileNotFoundError):
    """Raised when a strategy's model is missing or was only partially saved."""


class SubForest(NamedTuple):
    """A subset of a forest's trees, saved at `path` as a standalone MLlib model."""

    path: str
    trees: int
    nodes: int


def get_releases(spark: SparkSession, model_dir: str) -> Versions:
    """Return the releases under `model_dir`, each of which has a `forest_nodes` table."""
    return Versions(spark, f"{model_dir}/releases")


def _metadata_path(model_dir: str, strategy: str) -> str:
    return f"{model_dir}/{strategy}/card.json"


def read_model_metadata(
    spark: SparkSession, model_dir: str, strategy: str
) -> dict | None:
    """Return a strategy's model metadata, or None if the model was not fully saved."""
    return read_marker(spark, _metadata_path(model_dir, strategy)) or None


def save_models(
    spark: SparkSession,
    models: Models,
    model_dir: str,
    strategies: Sequence[str] = STRATEGIES,
    **extra: object,
) -> None:
    """Overwrite each strategy's saved model, then write its metadata, including `extra`.

    A strategy with no training data is marked as unfitted in its metadata. This tells loaders that
    the model is intentionally absent and that any older model is stale.
    """

    def save_model(strategy: str) -> None:
        if strategy in models:
            models[strategy].write().overwrite().save(f"{model_dir}/{strategy}")
        nodes = models[strategy].totalNumNodes if strategy in models else 0
        _write_model_metadata(spark, model_dir, strategy, nodes, extra)

    run_concurrently(spark, (partial(save_model, strategy) for strategy in strategies))


def merge_and_save_subforests(
    spark: SparkSession,
    subforests: Sequence[SubForest],
    model_dir: str,
    strategy: str,
    **extra: object,
) -> None:
    """Merge saved subforest files into one model, in the same format as `save_models`."""
    path = f"{model_dir}/{strategy}"
    *offsets, num_trees = accumulate((sub.trees for sub in subforests), initial=0)

    def merge_table(table: str) -> None:
        schema = spark.read.parquet(f"{subforests[0].path}/{table}").schema
        dfs = (
            spark.read.schema(schema).parquet(f"{sub.path}/{table}")
            for sub in subforests
        )
        id_col = schema.names[0]
        renumbered = (
            df.withColumn(id_col, df[id_col] + offset)
            for df, offset in zip(dfs, offsets)
        )
        write_table(union_all(renumbered), f"{path}/{table}")

    def write_mllib_metadata() -> None:
        metadata = json.loads(
            spark.read.text(f"{subforests[0].path}/metadata").first()[0]
        )
        metadata["numTrees"] = metadata["paramMap"]["numTrees"] = num_trees
        metadata_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(metadata))
        )
        metadata_df.write.mode("overwrite").text(f"{path}/metadata")

    # An empty metadata marker invalidates the previous model while its files are overwritten.
    write_marker(spark, _metadata_path(model_dir, strategy))
    run_concurrently(
        spark,
        [
            partial(merge_table, "data"),
            partial(merge_table, "treesMetadata"),
            write_mllib_metadata,
        ],
    )
    _write_model_metadata(
        spark, model_dir, strategy, sum(sub.nodes for sub in subforests), extra
    )


def _write_model_metadata(
    spark: SparkSession, model_dir: str, strategy: str, nodes: int, extra: dict
) -> None:
    metadata = {"fitted": nodes > 0, "nodes": nodes, "layout": MODEL_SIGNATURE, **extra}
    write_marker(spark, _metadata_path(model_dir, strategy), **metadata)


def count_saved_nodes(spark: SparkSession, model_dir: str) -> int:
    """Return the total node count of the saved models, as recorded in their metadata."""
    all_metadata = (
        read_model_metadata(spark, model_dir, strategy)
        for strategy in _list_fitted_strategies(spark, model_dir)
    )
    return sum(metadata.get("nodes", 0) for metadata in all_metadata)


def load_models(spark: SparkSession, model_dir: str) -> Models:
    """Load each fitted strategy's model. Raise `MissingModelError` if a strategy was not saved."""
    fitted = _list_fitted_strategies(spark, model_dir)
    loaders = (
        partial(RandomForestClassificationModel.load, f"{model_dir}/{name}")
        for name in fitted
    )
    return dict(zip(fitted, run_concurrently(spark, loaders), strict=True))


def load_as_nodes(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the saved model files directly into a DataFrame with the `forest_nodes` schema."""
    node_dfs = [
        spark.read.schema(SAVED_NODE_SCHEMA)
        .parquet(f"{model_dir}/{strategy}/data")
        .withColumn("strategy", F.lit(strategy))
        for strategy in _list_fitted_strategies(spark, model_dir)
    ]
    return (
        _to_node_table(union_all(node_dfs))
        if node_dfs
        else empty_input(spark, "forest_nodes")
    )


def _to_node_table(raw_nodes: DataFrame) -> DataFrame:
    """Convert saved MLlib nodes with a `strategy` column to the `forest_nodes` schema."""
    is_split = F.col("leftChild") >= 0
    counts = F.col("impurityStats")
    total_count = sum(counts[i] for i in range(len(LEAF_PROBABILITIES)))
    nodes = raw_nodes.select(
        "strategy", F.col("treeID").alias("tree_no"), "nodeData.*"
    ).select(
        *("strategy", "tree_no", "id"),
        F.when(is_split, F.get(F.lit(list(FEATURES)), "split.featureIndex")).alias(
            "feature"
        ),
        F.when(is_split, F.get("split.leftCategoriesOrThreshold", 0)).alias(
            "threshold"
        ),
        *(
            F.when(~is_split, F.try_divide(counts[i], total_count)).alias(
                probability_col
            )
            for i, probability_col in enumerate(LEAF_PROBABILITIES)
        ),
    )

    def number_nodes(tree: pd.DataFrame) -> pd.DataFrame:
        # MLlib numbers nodes in preorder. A split is followed by its left child, and a leaf by the
        # right sibling of the nearest left child at or above it: add 1 and strip trailing 0 bits.
        def next_node_no(number: int, has_children: bool) -> int:
            return (
                2 * number
                if has_children
                else (number + 1) // ((number + 1) & -(number + 1))
            )

        tree = tree.sort_values("id").drop(columns="id")
        numbers = accumulate(tree.feature.notna().iloc[:-1], next_node_no, initial=1)
        return tree.assign(node_no=list(numbers))

    return nodes.groupBy("strategy", "tree_no").applyInPandas(
        number_nodes, SCHEMAS["forest_nodes"]
    )


def load_as_arrays(spark: SparkSession, path: str) -> tuple[TreeArrays, np.ndarray]:
    """Return a saved forest as arrays with per-node class probabilities, plus its root indices."""
    raw_nodes = spark.read.schema(SAVED_NODE_SCHEMA).parquet(f"{path}/data")
    flattened = raw_nodes.select("treeID", "nodeData.*").selectExpr(
        *("treeID", "id", "impurityStats AS counts"),
        f"if(leftChild < 0, {NO_SPLIT}, split.featureIndex) AS feature",
        "if(leftChild < 0, 0, split.leftCategoriesOrThreshold[0]) AS threshold",
        "if(leftChild < 0, array(0, 0), array(leftChild - id, rightChild - id)) AS steps",
    )
    nodes = flattened.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    counts, offsets = (
        to_matrix(nodes[name].combine_chunks()) for name in ("counts", "steps")
    )
    trees = TreeArrays(
        feature=nodes["feature"].to_numpy(),
        threshold=nodes["threshold"].to_numpy(),
        children=np.arange(len(nodes))[:, None] + offsets,
        votes=counts / np.maximum(counts.sum(axis=1, keepdims=True), 1),
    )
    return trees, np.flatnonzero(nodes["id"].to_numpy() == 0)


def _list_fitted_strategies(spark: SparkSession, model_dir: str) -> list[str]:
    all_metadata = {
        strategy: read_model_metadata(spark, model_dir, strategy)
        for strategy in STRATEGIES
    }
    if missing := [
        strategy for strategy, metadata in all_metadata.items() if metadata is None
    ]:
        raise MissingModelError(
            f"No saved model for {', '.join(missing)} in {model_dir}"
        )
    if any(metadata["layout"] != MODEL_SIGNATURE for metadata in all_metadata.values()):
        raise ValueError(
            f"The models in {model_dir} were fitted with other features or classes"
        )
    return [
        strategy for strategy, metadata in all_metadata.items() if metadata["fitted"]
    ]


def save_symbol_forests(nodes: DataFrame, path: str) -> DataFrame:
    """Write per-underlying forests as one node table, partitioned by strategy and sorted by symbol.

    All underlyings can then be scored in one scan, and sorting enables data skipping by symbol.
    """
    clustered = nodes.hint("rebalance", "strategy", "symbol").sortWithinPartitions(
        "strategy", "symbol", "tree_no", "node_no"
    )
    return write_table(clustered, path, partition_by=["strategy"])


def load_symbol_forests(spark: SparkSession, path: str) -> DataFrame:
    """Load the per-underlying forests, with the `forest_nodes` columns plus `symbol`."""
    return spark.read.schema(f"symbol string, {SCHEMAS['forest_nodes']}").parquet(path)
