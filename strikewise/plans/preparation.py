"""Jobs that turn raw quotes into labelled call and put legs, including the intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from strikewise.domain import DEFAULT_RULES, INDICATORS, TradingRules
from strikewise.operators import legs, market, volatility
from strikewise.operators.features import build_legs_with_iv_flag
from strikewise.operators.quotes import QUOTE_FIELDS
from strikewise.plans import inputs
from strikewise.runtime import resolve_output_folder
from strikewise.sources.storage import write_table

LEG_KEY = ("quote_id", "side")


def clean_quotes(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Cast the raw chain's columns, drop near-expiry quotes and add each quote's overall volume."""
    quotes = inputs.quotes(spark, data_dir, rules)
    return quotes.select("quote_id", "symbol", *QUOTE_FIELDS, "overall_volume")


def daily_underlying(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Derive each underlying's daily price from its own option quotes."""
    return market.compute_daily_underlying_prices(inputs.quotes(spark, data_dir, rules))


def settle_quotes(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Look up each quote's underlying price at expiry in the chain, falling back to the close."""
    settled = _load_settled_quotes(spark, data_dir, rules)
    return settled.select(
        "quote_id", "symbol", "expire_date", "settle_price", "settle_source"
    )


def leg_profit_labels(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute P&L at expiry and long/short win labels for every call and put, traded or not."""
    labelled = legs.add_profit_labels(
        legs.split_legs(_load_settled_quotes(spark, data_dir, rules))
    )
    return labelled.select(
        *LEG_KEY, "strike", "premium", "settle_price", "pnl", "long_win", "short_win"
    )


def flag_high_iv(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Flag the legs whose implied volatility is above the mean of their underlying and side."""
    all_legs = legs.split_legs(inputs.quotes(spark, data_dir, rules))
    flagged = volatility.flag_high_iv(all_legs, volatility.mean_iv(all_legs))
    return flagged.select(*LEG_KEY, "symbol", "iv", "mean_iv", "iv_high")


def flag_iv_above_median(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Flag implied volatility above the exact median, which is robust to outliers."""
    all_legs = legs.split_legs(inputs.quotes(spark, data_dir, rules))
    flagged = volatility.flag_iv_above_median(all_legs)
    return flagged.select(*LEG_KEY, "symbol", "iv", "median_iv", "iv_high")


def traded_legs(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the traded call and put legs, classified as in, at or out of the money."""
    return legs.traded_legs(inputs.quotes(spark, data_dir, rules), rules).select(
        *LEG_KEY,
        *("symbol", "quote_date", "expire_date", "dte", "underlying_last", "strike"),
        *("premium", "iv", "volume", "overall_volume", "moneyness", "bucket_code"),
    )


def prepare_legs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the traded legs with outcomes, IV flags and indicators to the `legs` table.

    The job fails if a day has conflicting prices or indicators.
    """
    quotes = inputs.quotes(spark, data_dir, rules)
    flagged = build_legs_with_iv_flag(quotes, inputs.prices(spark, data_dir), rules)
    prepared = market.attach_macro(flagged, inputs.macro(spark, data_dir)).select(
        *LEG_KEY,
        *("symbol", "quote_date", "dte", "strike", "underlying_last"),
        *("premium", "iv", "iv_high", "volume", "overall_volume", "moneyness"),
        *("settle_price", "long_win", "short_win"),
        *INDICATORS,
    )
    return write_table(
        prepared, f"{resolve_output_folder(spark, out_dir)}/legs", partition_by=["side"]
    )


def _load_settled_quotes(
    spark: SparkSession, data_dir: str, rules: TradingRules
) -> DataFrame:
    quotes = inputs.quotes(spark, data_dir, rules)
    return market.settle_quotes(quotes, inputs.prices(spark, data_dir))
