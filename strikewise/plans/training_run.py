"""A training run that can be stopped at any point and resumed under the same run id."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import DEFAULT_RULES, STRATEGIES, TradingRules
from strikewise.functions.options import is_train
from strikewise.learning.groves import fit_and_save_models, saved_predictor
from strikewise.learning.settings import FULL_GRID, ForestSettings, Grid
from strikewise.learning.tuning import best_settings, cross_validate
from strikewise.operators.backtest import backtest, fill_missing_strategies
from strikewise.operators.scorecard import unpivot_metrics
from strikewise.plans import inputs
from strikewise.runtime import run_concurrently
from strikewise.sources.feature_files import write_feature_files
from strikewise.sources.model_store import read_model_metadata
from strikewise.sources.run_log import read_run_log, write_metrics
from strikewise.sources.storage import (
    list_names,
    read_marker,
    write_marker,
    write_table_once,
)


class TrainingRun:
    """One attempt of the run `run_id`, with step outputs stored under `<out_dir>/runs/<run_id>`.

    Each step writes a completion marker after its output and is skipped if the marker exists.
    Output without a marker is incomplete and is overwritten. The slowest steps, grid search and
    refitting, also checkpoint each completed fit. `forests` is either a hyperparameter grid or
    fixed settings. Metrics are written to `<out_dir>/run_log`, which all runs share.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        run_id: int,
        forests: Grid | ForestSettings = FULL_GRID,
        rules: TradingRules = DEFAULT_RULES,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._forests = forests
        self._rules = rules
        self.run_id = run_id
        self.folder = f"{out_dir}/runs/{run_id}"
        self._models_folder = f"{self.folder}/models"
        self._log_path = f"{out_dir}/run_log"
        self.attempt = len(list_names(spark, f"{self.folder}/attempts")) + 1
        write_marker(spark, f"{self.folder}/attempts/{self.attempt}")

    @cached_property
    def examples(self) -> DataFrame:
        """The stored features, labels and outcomes."""
        build_examples = partial(
            inputs.examples, self._spark, self._data_dir, self._rules
        )
        path = f"{self.folder}/features"
        return write_table_once(
            self._spark, build_examples, path, partition_by=["strategy", "split"]
        )

    @cached_property
    def search_results(self) -> DataFrame:
        """The stored cross-validation results of a grid search run."""
        run_search = partial(
            cross_validate, self.examples, self._forests, f"{self.folder}/trials"
        )
        return write_table_once(self._spark, run_search, f"{self.folder}/search")

    def export_features(self) -> None:
        """Write the train and test feature files used for serving."""
        path = f"{self.folder}/feature_files"
        if read_marker(self._spark, f"{path}/_finished") is None:
            write_feature_files(self.examples, path)
            write_marker(self._spark, f"{path}/_finished")

    def train(self, strategies: Sequence[str] = STRATEGIES) -> None:
        """Fit and save a model for each of the given strategies that does not have one yet."""
        pending = [
            strategy for strategy in strategies if self.fitted_in(strategy) is None
        ]
        if not pending:
            return
        if isinstance(self._forests, Grid):
            tuned_settings = best_settings(self.search_results, self._forests)
            settings = {
                name: tuned_settings[name] for name in pending if name in tuned_settings
            }
        else:
            settings = dict.fromkeys(pending, self._forests)
        train_df = self.examples.filter(is_train())
        checkpoint_dir = f"{self.folder}/groves"
        fit_and_save_models(
            train_df,
            settings,
            self._models_folder,
            pending,
            checkpoint_dir,
            attempt=self.attempt,
        )

    def finish(self) -> DataFrame:
        """Run all remaining steps and return the backtest results for the saved models."""
        examples = self.examples
        run_concurrently(self._spark, [self.train, self.export_features])

        def evaluate() -> DataFrame:
            predict = saved_predictor(self._spark, self._models_folder)
            return fill_missing_strategies(backtest(predict(examples)))

        results = write_table_once(self._spark, evaluate, f"{self.folder}/backtest")
        write_metrics(unpivot_metrics(results), self._log_path, self.run_id)
        return results

    def fitted_in(self, strategy: str) -> int | None:
        """Return the attempt number that saved a strategy's model, or None if it is not saved."""
        metadata = read_model_metadata(self._spark, self._models_folder, strategy)
        return metadata["attempt"] if metadata else None

    def logged_metrics(self) -> DataFrame:
        """Return this run's entries in the run log."""
        return read_run_log(self._spark, self._log_path).filter(
            F.col("run_id") == self.run_id
        )
