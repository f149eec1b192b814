"""Split quotes into call and put legs with a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.domain import DEFAULT_RULES, SIDES, AtmBand, TradingRules
from strikewise.functions.options import (
    buyer_profit,
    by_side,
    decode_moneyness,
    explode_literals,
    flag,
    moneyness_code,
    snap_to_zero,
)
from strikewise.operators.market import settle_quotes
from strikewise.operators.quotes import SIDE_FIELDS

# Maps each leg column to its (call, put) source columns in the quote.
LEG_FIELDS = {
    "premium": ("c_last", "p_last"),
    "iv": ("c_iv", "p_iv"),
    "volume": ("c_volume", "p_volume"),
}


def split_legs(quotes: DataFrame) -> DataFrame:
    """Explode each quote into a call row and a put row in a single scan."""
    # Selecting each field by side, instead of exploding structs, lets Spark prune unused columns.
    leg_columns = {
        name: by_side(F.col(call), F.col(put))
        for name, (call, put) in LEG_FIELDS.items()
    }
    return (
        quotes.withColumn("side", explode_literals(SIDES))
        .withColumns(leg_columns)
        .drop(*SIDE_FIELDS)
    )


def is_traded() -> Column:
    """Return a predicate for legs with non-zero volume, including negative corrections."""
    return F.col("volume") != 0


def filter_traded(legs: DataFrame) -> DataFrame:
    """Drop legs whose volume is null or 0."""
    return legs.filter(is_traded())


def classify_moneyness(legs: DataFrame, band: AtmBand) -> DataFrame:
    """Add `moneyness` and `bucket_code` based on each row's strike and underlying price."""
    bucket_code = moneyness_code(
        F.col("strike"), F.col("underlying_last"), band.lower, band.upper
    )
    with_bucket_code = legs.withColumn("bucket_code", bucket_code)
    return with_bucket_code.withColumn(
        "moneyness", decode_moneyness(F.col("bucket_code"))
    )


def add_expiry_pnl(legs: DataFrame) -> DataFrame:
    """Add `pnl` to settled legs: the buyer's profit per share, excluding fees."""
    profit = buyer_profit(F.col("settle_price"), F.col("strike"), F.col("premium"))
    return legs.withColumn("pnl", profit).withColumn("pnl", snap_to_zero(F.col("pnl")))


def add_profit_labels(legs: DataFrame) -> DataFrame:
    """Add `pnl`, `long_win` and `short_win`. Both flags are 0 when `pnl` is zero or null."""
    pnl = F.col("pnl")
    return add_expiry_pnl(legs).withColumns(
        {"long_win": flag(pnl > 0), "short_win": flag(pnl < 0)}
    )


def traded_legs(quotes: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Build traded legs with their moneyness buckets."""
    return classify_moneyness(filter_traded(split_legs(quotes)), rules.band)


def build_labelled_legs(
    quotes: DataFrame, prices: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Build traded legs with their moneyness buckets, settlement prices and profit labels."""
    return add_profit_labels(traded_legs(settle_quotes(quotes, prices), rules))
