"""Jobs that aggregate legs into buckets and slices, and build, export and refresh the features."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import (
    BUCKET_VOLUMES,
    DEFAULT_RULES,
    EXAMPLE_KEY,
    INDICATORS,
    SLICE_KEY,
    TradingRules,
)
from strikewise.functions.options import decode_moneyness
from strikewise.operators import features, history, slices
from strikewise.plans import inputs
from strikewise.runtime import materialize, resolve_output_folder
from strikewise.sources.feature_files import read_feature_files, write_feature_files
from strikewise.sources.feature_store import FeatureStore
from strikewise.sources.storage import write_table, write_table_once
from strikewise.sources.tables import read_input

logger = logging.getLogger(__name__)

FIRST_LOAD_BEFORE = datetime(2022, 2, 1)


def bucket_stats(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each moneyness bucket's leg count, long and short win rates, and mean volume."""
    return slices.compute_bucket_stats(
        inputs.legs_with_outcomes(spark, data_dir, rules)
    )


def pivot_bucket_volume(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Pivot each slice's mean traded volume into one column per bucket."""
    totals = slices.slice_totals(
        inputs.legs(spark, data_dir, rules), *slices.volume_measures()
    )
    return slices.mean_volumes(totals).select(*SLICE_KEY, *BUCKET_VOLUMES)


def slice_stats(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise each slice's legs: win rates, the share with high IV, and mean volumes."""
    market = inputs.MarketData(spark, data_dir, rules)
    legs = features.build_legs_with_iv_flag(market.quotes(), market.prices(), rules)
    measures = [
        *slices.volume_measures(),
        *slices.outcome_measures(),
        slices.iv_share(),
    ]
    return slices.mean_volumes(slices.slice_totals(legs, *measures)).select(
        *SLICE_KEY,
        "legs",
        slices.win_rate("long").alias("long_win_rate"),
        slices.win_rate("short").alias("short_win_rate"),
        "iv_share",
        "avg_volume",
        "avg_overall_volume",
    )


def fill_slice_context(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Add the underlying price and indicators to each slice, forward-filling missing values."""
    market = inputs.MarketData(spark, data_dir, rules)
    slice_prices = slices.slice_totals(market.legs(), slices.first_underlying_price())
    filled = history.fill_context(materialize(slice_prices), market.macro())
    return filled.select(*SLICE_KEY, "underlying_last", *INDICATORS, "filled_values")


def best_bucket(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the training label: the bucket with the highest win rate per slice and strategy."""
    return slices.label_best_bucket(
        inputs.load_slices_with_outcomes(spark, data_dir, rules)
    ).select(
        *EXAMPLE_KEY,
        decode_moneyness(F.col("label")).alias("moneyness"),
        "label",
        F.col("best_rate").alias("win_rate"),
    )


def binarize_iv_share(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Split slices by date and flag high IV shares, using a threshold fitted on train data only."""
    legs = features.build_legs_with_iv_flag(
        inputs.MarketData(spark, data_dir, rules).quotes(), rules=rules
    )
    iv_shares = materialize(slices.slice_totals(legs, slices.iv_share()))
    flagged = history.binarize_iv_share(history.time_split(iv_shares, rules))
    return flagged.select(*SLICE_KEY, "split", "iv_share", "threshold", "iv_flag")


def build_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
    macro_path: str | None = None,
) -> DataFrame:
    """Write the 16 features and the label for each slice and strategy to the `features` table.

    `macro_path` overrides the indicator table, e.g. with the output of `build_daily_indicators`.
    """
    macro = (
        read_input(spark, data_dir, "macro_daily", macro_path) if macro_path else None
    )
    examples = inputs.MarketData(spark, data_dir, rules).examples(macro)
    feature_table = examples.select(*features.FEATURE_TABLE_COLUMNS)
    path = f"{resolve_output_folder(spark, out_dir)}/features"
    return write_table(feature_table, path, partition_by=["strategy", "split"])


def feature_vectors(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Assemble a feature array for each complete example, and log how many are incomplete."""
    examples = inputs.examples(spark, data_dir, rules)
    examples = materialize(examples.select(*features.FEATURE_TABLE_COLUMNS))
    for strategy, total, incomplete in features.count_incomplete(examples).collect():
        level = logging.WARNING if incomplete else logging.INFO
        logger.log(
            level,
            "%d of %d examples for %s are incomplete",
            incomplete,
            total,
            strategy,
        )
    return features.assemble_features(examples).select(
        *EXAMPLE_KEY, "split", "label", "features"
    )


def export_feature_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write numbered train and test CSVs for calls and puts; read them back as one DataFrame."""
    path = f"{resolve_output_folder(spark, out_dir)}/feature_files"
    write_feature_files(materialize(inputs.examples(spark, data_dir, rules)), path)
    return read_feature_files(spark, path)


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
    first_load_before: datetime = FIRST_LOAD_BEFORE,
) -> DataFrame:
    """Initialise the feature store from quotes loaded before a cutoff, then apply the rest.

    The result has each row's label and IV flag from the initial load alongside the current values.
    The initial values are snapshotted before the update starts, so a rerun returns the same rows,
    even after an interrupted run.
    """
    chain = read_input(spark, data_dir, "option_chain")
    prices = inputs.prices(spark, data_dir)
    macro = inputs.macro(spark, data_dir)
    store_dir = f"{resolve_output_folder(spark, out_dir)}/feature_store"
    store = FeatureStore(spark, store_dir, rules)

    def run_initial_load() -> DataFrame:
        cutoff = F.lit(first_load_before.isoformat()).cast("timestamp_ntz")
        store.update(chain.filter(F.col("loaded_at") < cutoff), prices, macro)
        return store.read().selectExpr(
            *EXAMPLE_KEY, "label AS previous_label", "iv_flag AS previous_iv_flag"
        )

    initial_snapshot = write_table_once(
        spark, run_initial_load, f"{store_dir}/first_load"
    )
    store.update(chain, prices, macro)
    return store.read().join(initial_snapshot, list(EXAMPLE_KEY), "left")
