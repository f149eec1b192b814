"""Data quality reports for the inputs and diagnostics for the training data."""

from pyspark.sql import DataFrame, SparkSession

from strikewise.domain import DEFAULT_RULES, TradingRules
from strikewise.operators import diagnostics, quality, sketches, spreads
from strikewise.operators.features import build_legs_with_iv_flag
from strikewise.operators.history import time_split
from strikewise.operators.legs import split_legs
from strikewise.operators.slices import label_best_bucket
from strikewise.plans import inputs
from strikewise.sources.tables import read_input


def chain_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw chain's missing, unparseable, zero and negative values per symbol and field."""
    return quality.profile_chain_quality(read_input(spark, data_dir, "option_chain"))


def check_lookup_dates(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate and missing price and indicator dates, and the quotes each one affects."""
    quotes = inputs.quotes(spark, data_dir, rules)
    prices = inputs.prices(spark, data_dir)
    macro = inputs.macro(spark, data_dir)
    return quality.find_lookup_key_issues(quotes, prices, macro)


def reconcile_underlying_prices(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the chain's daily price with the official close, as both are settlement sources."""
    quotes = inputs.quotes(spark, data_dir, rules)
    return quality.reconcile_prices(quotes, inputs.prices(spark, data_dir))


def settlement_coverage(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Report settlement sources by month, and legs counted as non-wins due to a missing price."""
    return quality.settlement_coverage(
        inputs.legs_with_outcomes(spark, data_dir, rules)
    )


def suspect_premiums(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Count the wins that depend on a last price that was not tradable on the quote date."""
    return quality.summarize_suspect_premiums(
        inputs.legs_with_outcomes(spark, data_dir, rules)
    )


def label_balance(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Report the label distribution and how many labels are decided only by the tie-breaker."""
    labelled = label_best_bucket(
        inputs.load_slices_with_outcomes(spark, data_dir, rules)
    )
    return diagnostics.label_balance(time_split(labelled, rules))


def split_leakage_report(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Measure leakage from the test period into training through late expiries and the mean IV."""
    quotes = inputs.MarketData(spark, data_dir, rules).quotes()
    return diagnostics.measure_split_leakage(split_legs(quotes), rules)


def feature_drift(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Measure each feature's drift between train and test, and count values unseen in training."""
    return diagnostics.feature_drift(
        inputs.slices_with_features(spark, data_dir, rules)
    )


def moneyness_band_sweep(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Report how buckets, win rates and labels vary with the width of the at-the-money band."""
    market = inputs.MarketData(spark, data_dir, rules)
    legs = diagnostics.repartition_for_sweep(
        market.legs_with_outcomes(), market.quotes().count()
    )
    return diagnostics.moneyness_band_sweep(legs)


def strategy_payoff_summary(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each strategy's win rate and P&L, with subtotals."""
    market = inputs.MarketData(spark, data_dir, rules)
    return diagnostics.summarize_payoffs(
        build_legs_with_iv_flag(market.quotes(), market.prices(), rules)
    )


def bull_spread_outcomes(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Count the profitable bull spreads among all those possible between two buckets of a slice."""
    return spreads.count_bull_spread_outcomes(
        inputs.legs_with_outcomes(spark, data_dir, rules)
    )


def approx_iv_quantiles(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate IV percentiles per underlying and side, as inexpensive candidate thresholds."""
    return sketches.estimate_iv_quantiles(
        split_legs(inputs.MarketData(spark, data_dir, rules).quotes())
    )


def approx_pnl_quantiles(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the tail quantiles of each strategy's P&L, which win rates do not capture."""
    return sketches.estimate_payoff_quantiles(
        inputs.legs_with_outcomes(spark, data_dir, rules)
    )


def approx_contract_counts(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of distinct contracts among each bucket's legs."""
    return sketches.estimate_contract_counts(inputs.legs(spark, data_dir, rules))
