"""Train forests of any size in bounded memory by fitting, saving and releasing subforests.

MLlib distributes the training rows across the cluster but keeps the trees in the driver heap, where
200 deep trees on 50,000 rows take gigabytes. Since trees are independent, a large forest is fitted
as several MLlib forests on the same rows with different seeds. The split into subforests depends
only on the settings and row count; available memory only controls how many are trained
concurrently. Spark then merges their files into one model, without ever holding the full model in
the heap.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from threading import Condition

from pyspark.sql import DataFrame, SparkSession

from strikewise.domain import STRATEGIES
from strikewise.learning.forests import (
    fit_each,
    predict_bucket,
    random_forest,
    training_vectors,
)
from strikewise.learning.node_tables import StoredForests
from strikewise.learning.settings import ForestSettings, depth_limit
from strikewise.operators.advice import Predictor
from strikewise.runtime import (
    get_broadcast_limit,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from strikewise.sources import model_store
from strikewise.sources.model_store import SubForest
from strikewise.sources.storage import run_once

# Spark config key for the training heap budget in bytes, and the heap fraction used if it is unset.
FIT_BYTES = "spark.strikewise.fitBytes"
HEAP_SHARE = 0.8
# Heap usage per training row while fitting one tree of unlimited depth.
BYTES_PER_TREE_AND_ROW = 700
MAX_SUBFOREST_BYTES = 280_000_000
# MLlib adds the partition index to the seed, so subforest seeds must be far apart.
SEED_STRIDE = 1_000_003
# Bytes that each node of a loaded model adds to every scoring task.
BYTES_PER_LOADED_NODE = 160


class HeapBudget:
    """Limits concurrent work by reserved heap bytes. Work that exceeds the capacity runs alone."""

    def __init__(self):
        self._reserved, self._changed = 0, Condition()

    @contextmanager
    def reserve(self, num_bytes: int, capacity: int) -> Iterator[None]:
        """Block until `num_bytes` can be reserved, and release them when the context exits."""
        with self._changed:
            self._changed.wait_for(
                lambda: self._reserved <= max(capacity - num_bytes, 0)
            )
            self._reserved += num_bytes
        try:
            yield
        finally:
            with self._changed:
                self._reserved -= num_bytes
                self._changed.notify_all()


# All training in an application shares the driver heap, regardless of which job started it.
_HEAP_BUDGET = HeapBudget()


def estimate_training_bytes(settings: ForestSettings, num_examples: int) -> int:
    """Estimate the heap needed to fit a forest on `num_examples` rows, capped by the depth limit."""
    effective_rows = min(
        num_examples, settings.max_fit_rows, 4 * 2 ** depth_limit(settings.max_depth)
    )
    return BYTES_PER_TREE_AND_ROW * settings.num_trees * effective_rows


def split_into_subforests(
    settings: ForestSettings, num_examples: int
) -> list[ForestSettings]:
    """Split a forest into subforests within `MAX_SUBFOREST_BYTES`, or single trees if none fits."""
    max_trees = max(
        MAX_SUBFOREST_BYTES
        // estimate_training_bytes(replace(settings, num_trees=1), num_examples),
        1,
    )
    tree_counts = (
        min(max_trees, settings.num_trees - offset)
        for offset in range(0, settings.num_trees, max_trees)
    )
    return [
        replace(settings, num_trees=num_trees, seed=settings.seed + i * SEED_STRIDE)
        for i, num_trees in enumerate(tree_counts)
    ]


def fit_subforests(
    examples: DataFrame,
    num_examples: int,
    settings: ForestSettings,
    checkpoint_dir: str | None = None,
) -> list[SubForest]:
    """Fit a forest on `num_examples` complete examples and save its subforests to shared storage.

    If `checkpoint_dir` is set, subforests are saved there and a restarted job skips the completed
    ones. The directory must be used only for these examples.
    """
    spark = examples.sparkSession
    subforests = split_into_subforests(settings, num_examples)
    folder = resolve_output_folder(spark, checkpoint_dir)
    vectors_df = training_vectors(examples, num_examples, settings)
    train_df = materialize(vectors_df) if len(subforests) > 1 else vectors_df
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    capacity = int(spark.conf.get(FIT_BYTES, None) or HEAP_SHARE * heap_bytes)

    def fit_and_save(subforest: ForestSettings) -> tuple[str, int]:
        model = random_forest(subforest).fit(train_df)
        name = f"grove-{uuid.uuid4().hex}"
        model.save(f"{folder}/{name}")
        return name, model.totalNumNodes

    def fit_within_budget(subforest: ForestSettings) -> SubForest:
        with _HEAP_BUDGET.reserve(
            estimate_training_bytes(subforest, num_examples), capacity
        ):
            name, num_nodes = run_once(
                spark, checkpoint_dir, subforest, partial(fit_and_save, subforest)
            )
        return SubForest(f"{folder}/{name}", subforest.num_trees, num_nodes)

    return run_concurrently(
        spark, (partial(fit_within_budget, subforest) for subforest in subforests)
    )


def fit_and_save_models(
    examples: DataFrame,
    settings: Mapping[str, ForestSettings],
    folder: str,
    strategies: Sequence[str] = STRATEGIES,
    checkpoint_dir: str | None = None,
    **metadata: object,
) -> None:
    """Combine `forests.fit_models` and `model_store.save_models` without keeping models in memory.

    Each strategy's model is saved as soon as its subforests are, so it survives an interrupted job.
    With `checkpoint_dir` (see `fit_subforests`), completed subforests of unfinished strategies are
    preserved too.
    """
    spark = examples.sparkSession

    def fit_strategy(strategy: str, strategy_df: DataFrame, num_examples: int) -> None:
        strategy_checkpoint_dir = checkpoint_dir and f"{checkpoint_dir}/{strategy}"
        subforests = fit_subforests(
            strategy_df, num_examples, settings[strategy], strategy_checkpoint_dir
        )
        model_store.merge_and_save_subforests(
            spark, subforests, folder, strategy, **metadata
        )

    fitted = fit_each(
        examples, [name for name in strategies if name in settings], fit_strategy
    )
    model_store.save_models(
        spark, {}, folder, [s for s in strategies if s not in fitted], **metadata
    )


def saved_predictor(spark: SparkSession, folder: str) -> Predictor:
    """Build a predictor from saved models, using a node table if they are too large to send per task."""
    if model_store.count_saved_nodes(
        spark, folder
    ) * BYTES_PER_LOADED_NODE <= get_broadcast_limit(spark):
        return partial(predict_bucket, models=model_store.load_models(spark, folder))
    return load_node_predictor(spark, folder)


def load_node_predictor(spark: SparkSession, folder: str) -> Predictor:
    """Load saved models as a node table predictor that scores each row with only its strategy's trees."""
    return StoredForests(materialize(model_store.load_as_nodes(spark, folder))).predict
