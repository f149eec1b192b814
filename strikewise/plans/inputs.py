"""Shared loaders that read job inputs from a data directory."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strikewise.domain import TradingRules
from strikewise.learning.node_tables import StoredForests, check_forest_integrity
from strikewise.operators.advice import Predictor
from strikewise.operators.features import (
    slices_to_examples,
    build_examples,
    build_slice_features,
    build_features_from_totals,
)
from strikewise.operators.legs import build_labelled_legs, traded_legs
from strikewise.operators.quotes import clean_quotes
from strikewise.operators.slices import outcome_measures, slice_totals
from strikewise.runtime import resolve_output_folder, run_concurrently
from strikewise.sources.key_sets import KeySet
from strikewise.sources.market_store import MarketStore, Scorer
from strikewise.sources.model_store import get_releases
from strikewise.sources.storage import fingerprint, write_scratch_table
from strikewise.sources.tables import read_input

logger = logging.getLogger(__name__)


def quotes(spark: SparkSession, data_dir: str, rules: TradingRules) -> DataFrame:
    """Read and clean the quotes in the data directory's base option chain table."""
    return clean_quotes(read_input(spark, data_dir, "option_chain"), rules)


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data directory's base table of closing prices."""
    return read_input(spark, data_dir, "underlying_prices")


def macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data directory's base table of economic indicators."""
    return read_input(spark, data_dir, "macro_daily")


class MarketData:
    """A data directory's quotes, prices and indicators, including all published deliveries.

    Reads the published version of the nightly store, or the base tables if there is no store. Use
    one `MarketData` instance per job, so that all reads see the same version.
    """

    def __init__(self, spark: SparkSession, data_dir: str, rules: TradingRules):
        store = MarketStore(spark, data_dir)
        self._spark = spark
        self._data_dir = data_dir
        self._rules = rules
        self._published = store.published() if store.latest() else None

    def quotes(self) -> DataFrame:
        """Return the cleaned quotes."""
        if self._published:
            return self._published.quotes(self._rules)
        return quotes(self._spark, self._data_dir, self._rules)

    def prices(self) -> DataFrame:
        """Return the daily closing prices."""
        return self._table("underlying_prices")

    def macro(self) -> DataFrame:
        """Return the daily economic indicators."""
        return self._table("macro_daily")

    def legs(self) -> DataFrame:
        """Return the traded legs with their buckets."""
        return traded_legs(self.quotes(), self._rules)

    def legs_with_outcomes(self) -> DataFrame:
        """Return the traded legs with their buckets, settlement prices and profits."""
        return build_labelled_legs(self.quotes(), self.prices(), self._rules)

    def slices(self, symbols: KeySet | None = None) -> DataFrame:
        """Return slices with their 16 features and no outcomes, optionally filtered by symbol."""
        if self._has_features():
            return self._published.slices(symbols)
        selected_quotes = symbols.pick(self.quotes()) if symbols else self.quotes()
        return build_slice_features(selected_quotes, self.macro(), rules=self._rules)

    def examples(self, macro: DataFrame | None = None) -> DataFrame:
        """Return labelled examples for all four strategies. `macro` overrides the indicators."""
        macro = self.macro() if macro is None else macro
        if self._has_features():
            totals = self._published.slice_totals()
            return slices_to_examples(
                build_features_from_totals(totals, macro, self._rules)
            )
        return build_examples(self.quotes(), self.prices(), macro, self._rules)

    def _has_features(self) -> bool:
        return self._published is not None and self._published.follows(self._rules)

    def _table(self, name: str) -> DataFrame:
        if self._published:
            return self._published.table(name)
        return read_input(self._spark, self._data_dir, name)


def legs(spark: SparkSession, data_dir: str, rules: TradingRules) -> DataFrame:
    """Load the traded legs with their buckets."""
    return MarketData(spark, data_dir, rules).legs()


def legs_with_outcomes(
    spark: SparkSession, data_dir: str, rules: TradingRules
) -> DataFrame:
    """Load the traded legs with their buckets, settlement prices and profits."""
    return MarketData(spark, data_dir, rules).legs_with_outcomes()


def load_slices_with_outcomes(
    spark: SparkSession, data_dir: str, rules: TradingRules
) -> DataFrame:
    """Load the slices with per-bucket leg and win counts."""
    return slice_totals(legs_with_outcomes(spark, data_dir, rules), *outcome_measures())


def slices_with_features(
    spark: SparkSession, data_dir: str, rules: TradingRules
) -> DataFrame:
    """Load the slices with their 16 features. No outcomes are needed, so prices are not read."""
    return MarketData(spark, data_dir, rules).slices()


def examples(spark: SparkSession, data_dir: str, rules: TradingRules) -> DataFrame:
    """Load the labelled examples for all four strategies."""
    return MarketData(spark, data_dir, rules).examples()


def stored_examples(
    spark: SparkSession, data_dir: str, rules: TradingRules
) -> DataFrame:
    """Write the examples to a scratch table and return it.

    The table is partitioned by strategy and split, so each model fit reads only its own partition.
    """
    return write_scratch_table(examples(spark, data_dir, rules), ["strategy", "split"])


def load_active_forests(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read forest nodes from `path`, else the latest release, else the `forest_nodes` table."""
    releases = get_releases(spark, data_dir)
    version = releases.latest()
    return read_input(
        spark, releases.path(version) if version else data_dir, "forest_nodes", path
    )


def stored_forests(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> Predictor:
    """Build a predictor from the nodes returned by `load_active_forests`."""
    return build_predictor(load_active_forests(spark, data_dir, path))


def build_predictor(nodes: DataFrame) -> Predictor:
    """Build a predictor from a node table, and log a warning for each missing or corrupt forest."""
    for strategy, tree_count, _, broken_count in check_forest_integrity(
        nodes
    ).collect():
        if tree_count == 0:
            logger.warning("No stored forest for %s", strategy)
        elif broken_count > 0:
            logger.warning(
                "%d of %d stored trees for %s are broken",
                broken_count,
                tree_count,
                strategy,
            )
    return StoredForests(nodes).predict


def load_active_scorer(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> Scorer:
    """Load the active forests as a scorer, with a fingerprint for detecting model changes."""
    nodes = load_active_forests(spark, data_dir, path)
    return Scorer(build_predictor(nodes), fingerprint(nodes))


def load_store_and_scorer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    rules: TradingRules,
    forests_path: str | None = None,
) -> tuple[MarketStore, Scorer]:
    """Return the nightly store in `out_dir`, seeded from `data_dir` if needed, and the scorer."""
    scorer = load_active_scorer(spark, data_dir, forests_path)
    store = MarketStore(spark, resolve_output_folder(spark, out_dir))
    store.load(data_dir, scorer, rules)
    return store, scorer


def build_while_loading_forests(
    build_fn: Callable[[SparkSession, str, TradingRules], DataFrame],
    spark: SparkSession,
    data_dir: str,
    rules: TradingRules,
    forests_path: str | None = None,
) -> tuple[DataFrame, Predictor]:
    """Run `build_fn` and `stored_forests` concurrently, and return the DataFrame and predictor."""
    load_forests = partial(stored_forests, spark, data_dir, forests_path)
    df, predict = run_concurrently(
        spark, [partial(build_fn, spark, data_dir, rules), load_forests]
    )
    return df, predict
