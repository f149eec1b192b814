"""Daily market data lookups for quotes: settlement prices and economic indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikewise.domain import INDICATORS
from strikewise.operators.quotes import filter_dated, null_non_finite
from strikewise.runtime import Lookup

PRICE_KEY = ("symbol", "price_date")


def deduplicate_lookup(
    table: DataFrame, key: Sequence[str], value_columns: Sequence[str], description: str
) -> DataFrame:
    """Deduplicate a lookup table, failing the job if a key has conflicting values.

    Duplicate keys would otherwise silently fan out the quotes in a join.
    """
    consistency_checks = (
        f"min({name}) <=> max({name}) AND count({name}) IN (0, count(*))"
        for name in value_columns
    )
    error_message = F.concat_ws(" ", F.lit(f"Conflicting {description} for"), *key)
    return (
        null_non_finite(table, value_columns)
        .groupBy(*key)
        .agg(
            F.expr(" AND ".join(consistency_checks)).alias("alike"),
            *(F.max(name).alias(name) for name in value_columns),
        )
        .filter(F.assert_true("alike", error_message).isNull())
        .drop("alike")
    )


def get_daily_closes(prices: DataFrame) -> DataFrame:
    """Return the official `close_price`, deduplicated by underlying and day."""
    return deduplicate_lookup(prices, PRICE_KEY, ["close_price"], "closing prices")


def get_daily_indicators(macro: DataFrame) -> DataFrame:
    """Return the eight macro indicators, deduplicated by day."""
    return deduplicate_lookup(macro, ["macro_date"], INDICATORS, "indicators")


def compute_daily_underlying_prices(quotes: DataFrame) -> DataFrame:
    """Compute each underlying's daily `price` as the mean over that day's quotes."""
    return (
        filter_dated(quotes)
        .groupBy("symbol", "quote_date")
        .agg(F.avg("underlying_last").alias("price"), F.count("*").alias("quotes"))
    )


def compute_daily_totals(quotes: DataFrame) -> DataFrame:
    """Compute the mean `price` and each side's IV sum and count per underlying and day.

    Null dates are included. Settlement prices and mean IVs both derive from this single scan.
    """
    return quotes.groupBy("symbol", "quote_date").agg(
        F.avg("underlying_last").alias("price"),
        *(F.sum(iv).alias(f"{iv}_sum") for iv in ("c_iv", "p_iv")),
        *(F.count(iv).alias(f"{iv}_count") for iv in ("c_iv", "p_iv")),
    )


def join_daily_prices(daily_chain_prices: DataFrame, prices: DataFrame) -> DataFrame:
    """Full outer join the daily `chain_price` and `close_price`, dropping rows with neither."""
    chain_prices = filter_dated(daily_chain_prices).select(
        "symbol",
        F.col("quote_date").alias("price_date"),
        F.col("price").alias("chain_price"),
    )
    joined = chain_prices.join(get_daily_closes(prices), list(PRICE_KEY), "full")
    return joined.filter(F.coalesce("chain_price", "close_price").isNotNull())


def compute_settlement_prices(
    daily_chain_prices: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute `settle_price` per underlying and day, preferring the chain price to the close."""
    return join_daily_prices(daily_chain_prices, prices).select(
        "symbol",
        F.col("price_date").alias("expire_date"),
        F.coalesce("chain_price", "close_price").alias("settle_price"),
        F.col("chain_price").isNotNull().alias("from_chain"),
    )


def settle_quotes(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """Derive settlement prices from the quotes and daily closes, and join them to the quotes."""
    return join_settlement_prices(
        quotes,
        compute_settlement_prices(compute_daily_underlying_prices(quotes), prices),
    )


def join_settlement_prices(quotes: DataFrame, settlements: DataFrame) -> DataFrame:
    """Join the settlement price and source on the exact expiry date, keeping unmatched quotes."""
    from_chain = F.col("from_chain")
    source = F.when(from_chain, "chain").when(~from_chain, "close").otherwise("none")
    settled_quotes = (
        Lookup(settlements, ["symbol", "expire_date"])
        .narrowed_to(quotes)
        .join_to(quotes)
    )
    return settled_quotes.withColumn("settle_source", source).drop("from_chain")


def attach_macro(rows: DataFrame, macro: DataFrame) -> DataFrame:
    """Left join the macro indicators on the exact `quote_date`; unmatched rows get nulls."""
    indicators = get_daily_indicators(macro).withColumnRenamed(
        "macro_date", "quote_date"
    )
    # Safe to broadcast: one row per day is about 3 MB per century, regardless of quote volume.
    return rows.join(F.broadcast(indicators), "quote_date", "left")
