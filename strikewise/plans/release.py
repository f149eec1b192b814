"""Model release job: promote new forests only where they outperform the active ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import (
    DEFAULT_RULES,
    EXAMPLE_KEY,
    LEAF_PROBABILITIES,
    TradingRules,
)
from strikewise.functions.options import get_bucket_measure, is_test
from strikewise.learning.forests import fit_on_train
from strikewise.learning.node_tables import StoredForests, check_forest_integrity
from strikewise.learning.settings import STANDARD_FOREST, ForestSettings
from strikewise.operators.advice import Predictor
from strikewise.operators.backtest import fill_missing_strategies
from strikewise.operators.features import is_complete
from strikewise.plans import inputs
from strikewise.runtime import materialize, resolve_output_folder
from strikewise.sources.model_store import load_as_nodes, get_releases, save_models
from strikewise.sources.storage import write_table
from strikewise.sources.tables import input_path

# Absolute tolerance for comparing profit rates and sums of leaf probabilities.
TOLERANCE = 1e-9


def promote_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
    settings: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Train a new forest per strategy and promote those with a higher test-set profit rate.

    Ties keep the stored forest. Each release writes `forest_nodes` and `decisions` to a new
    versioned folder under `releases` before it is marked published. Earlier forests are retained.
    If `out_dir` is the data folder, all stored-model jobs use the latest published release.
    """
    releases = get_releases(spark, resolve_output_folder(spark, out_dir))
    version = releases.latest() + 1
    folder = releases.path(version)
    examples, predict_stored = inputs.build_while_loading_forests(
        inputs.stored_examples, spark, data_dir, rules
    )
    save_models(spark, fit_on_train(examples, settings), f"{folder}/models")
    new_nodes = _validate_trees(load_as_nodes(spark, f"{folder}/models"))

    scored = _add_prediction(examples.filter(is_complete()), predict_stored, "stored")
    scored = materialize(
        _add_prediction(scored, StoredForests(new_nodes).predict, "new")
    )
    decisions = write_table(_decide_promotions(scored), f"{folder}/decisions")
    promoted_strategies = [
        row.strategy for row in decisions.filter("promoted").collect()
    ]
    is_promoted = F.col("strategy").isin(promoted_strategies)
    retained_nodes = inputs.load_active_forests(spark, data_dir).filter(~is_promoted)
    nodes = new_nodes.filter(is_promoted).unionByName(retained_nodes)
    released_nodes = write_table(nodes, input_path(folder, "forest_nodes"))
    releases.mark_published(version, promoted=promoted_strategies)

    predictions = _add_prediction(
        scored, StoredForests(released_nodes).predict, "served"
    )
    return predictions.join(F.broadcast(decisions), "strategy").select(
        *(*EXAMPLE_KEY, "split", "label", "stored_prediction", "new_prediction"),
        *("stored_p_model", "new_p_model", "promoted", "served_prediction"),
    )


def _validate_trees(nodes: DataFrame) -> DataFrame:
    """Return the non-empty trees, checking they are complete and leaf probabilities sum to 1."""
    probability_sum = F.expr(" + ".join(LEAF_PROBABILITIES))
    # With very few rows, a bootstrap sample can be empty. The resulting tree never votes.
    is_empty = (F.col("node_no") == 1) & F.isnull("feature") & probability_sum.isNull()
    trees = materialize(nodes.filter(~is_empty))
    if not check_forest_integrity(trees).filter("broken_trees > 0").isEmpty():
        raise ValueError("A new tree lacks its root or a child of a split")
    sums_to_one = (F.abs(probability_sum - 1) <= TOLERANCE).eqNullSafe(True)
    if not trees.filter(F.isnull("feature") & ~sums_to_one).isEmpty():
        raise ValueError("The shares of a new leaf do not add up to 1")
    return trees


def _add_prediction(examples: DataFrame, predict: Predictor, prefix: str) -> DataFrame:
    prediction = F.col("prediction").alias(f"{prefix}_prediction")
    return predict(examples).select(*examples.columns, prediction)


def _decide_promotions(scored: DataFrame) -> DataFrame:
    """Return one row per strategy with the stored and new profit rates and a `promoted` flag."""
    profit_rates = (
        F.avg(get_bucket_measure(F.col(f"{prefix}_prediction"), "rate")).alias(
            f"{prefix}_p_model"
        )
        for prefix in ("stored", "new")
    )
    results = fill_missing_strategies(
        scored.filter(is_test()).groupBy("strategy").agg(*profit_rates)
    )
    is_better = F.col("new_p_model") - F.col("stored_p_model") > TOLERANCE
    return results.withColumn(
        "promoted", F.coalesce(is_better, F.isnotnull("new_p_model"))
    )
