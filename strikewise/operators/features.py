"""Build per-slice model features and labelled training examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.domain import (
    BUCKET_VOLUMES,
    DEFAULT_RULES,
    EXAMPLE_KEY,
    FEATURES,
    INDICATORS,
    TradingRules,
)
from strikewise.operators.history import binarize_iv_share, fill_context, time_split
from strikewise.operators.legs import add_profit_labels, split_legs, traded_legs
from strikewise.operators.market import (
    compute_daily_totals,
    join_settlement_prices,
    compute_settlement_prices,
)
from strikewise.operators.slices import (
    BUCKET_RATES,
    label_best_bucket,
    first_underlying_price,
    iv_share,
    mean_volumes,
    outcome_measures,
    slice_totals,
    volume_measures,
)
from strikewise.operators.volatility import (
    flag_high_iv,
    mean_iv,
    compute_mean_iv_from_daily_totals,
)
from strikewise.runtime import materialize, run_concurrently

# Feature table columns other than the example key and split.
EXAMPLE_VALUE_COLUMNS = (
    "win_rate",
    "iv_flag",
    "avg_volume",
    "avg_overall_volume",
    "underlying_last",
    *INDICATORS,
    "label",
    *BUCKET_VOLUMES,
)
FEATURE_TABLE_COLUMNS = (*EXAMPLE_KEY, "split", *EXAMPLE_VALUE_COLUMNS)
# Additional columns required for backtesting.
OUTCOME_COLUMNS = (
    "side",
    *BUCKET_RATES,
    "itm_legs",
    "atm_legs",
    "otm_legs",
    "open_legs",
)


def build_legs_with_iv_flag(
    quotes: DataFrame,
    prices: DataFrame | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build traded legs with the `iv_high` flag, including outcomes if `prices` is provided."""
    if prices is None:
        return flag_high_iv(traded_legs(quotes, rules), mean_iv(split_legs(quotes)))
    daily_totals = materialize(compute_daily_totals(quotes))
    settled_quotes, iv_means = run_concurrently(
        quotes.sparkSession,
        [
            lambda: join_settlement_prices(
                quotes, compute_settlement_prices(daily_totals, prices)
            ),
            lambda: compute_mean_iv_from_daily_totals(daily_totals),
        ],
    )
    return flag_high_iv(add_profit_labels(traded_legs(settled_quotes, rules)), iv_means)


def build_slice_features(
    quotes: DataFrame,
    macro: DataFrame,
    prices: DataFrame | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build one row per slice with its split, 16 features and, given `prices`, its outcomes."""
    measures = [*volume_measures(), iv_share(), first_underlying_price()]
    if prices is not None:
        measures += outcome_measures()
    slices = materialize(
        slice_totals(build_legs_with_iv_flag(quotes, prices, rules), *measures)
    )
    return build_features_from_totals(slices, macro, rules)


def build_features_from_totals(
    slices: DataFrame, macro: DataFrame, rules: TradingRules
) -> DataFrame:
    """Add the split and the 16 features to stored or materialized slice totals."""
    return (
        time_split(slices, rules)
        .transform(binarize_iv_share)
        .transform(fill_context, macro)
        .transform(mean_volumes)
    )


def build_examples(
    quotes: DataFrame,
    prices: DataFrame,
    macro: DataFrame,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build examples for all four strategies, with features, labels and backtest outcomes."""
    return slices_to_examples(build_slice_features(quotes, macro, prices, rules))


def slices_to_examples(slices: DataFrame) -> DataFrame:
    """Expand each slice with features and outcomes into a long and a short labelled example."""
    return label_best_bucket(slices).select(*FEATURE_TABLE_COLUMNS, *OUTCOME_COLUMNS)


def is_complete() -> Column:
    """Return a predicate that is true when all 16 features are non-null.

    Incomplete rows are never imputed, used for training or scored.
    """
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))


def feature_array() -> Column:
    """Return the 16 features as an array of doubles, in model input order."""
    return F.array(*FEATURES).cast("array<double>")


def assemble_features(rows: DataFrame) -> DataFrame:
    """Drop rows with missing features and add the `features` array column."""
    return rows.filter(is_complete()).withColumn("features", feature_array())


def count_incomplete(examples: DataFrame) -> DataFrame:
    """Count all `examples` and those with missing features (`incomplete`) per strategy."""
    return examples.groupBy("strategy").agg(
        F.count("*").alias("examples"), F.count_if(~is_complete()).alias("incomplete")
    )
