"""Data quality checks for input issues that cleaning and settlement would otherwise hide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.domain import PRICE_TOLERANCE
from strikewise.functions.options import buyer_profit
from strikewise.functions.parsing import is_blank
from strikewise.operators.market import (
    join_daily_prices,
    compute_daily_underlying_prices,
)
from strikewise.operators.quotes import (
    DATE_FIELDS,
    QUOTE_FIELDS,
    SHARED_FIELDS,
    filter_dated,
    cast_chain_columns,
)
from strikewise.runtime import union_all

# Maximum difference, relative to the close, for the chain price to count as a match.
PRICE_MATCH_TOLERANCE = 0.005


def profile_chain_quality(chain: DataFrame) -> DataFrame:
    """Count missing, unparseable, zero and negative values per underlying and raw field."""
    missing_flags = {
        f"{field}_missing": (
            F.isnull(field) if field in SHARED_FIELDS else is_blank(F.col(field))
        )
        for field in QUOTE_FIELDS
    }

    def profile_field(field: str) -> Column:
        numeric_expr = "double(NULL)" if field in DATE_FIELDS else field
        return F.expr(
            f"struct('{field}' AS field, count_if({field}_missing) AS missing,"
            f" count({field}) AS readable,"
            f" count_if({numeric_expr} = 0) AS zeros, count_if({numeric_expr} < 0) AS negatives)"
        )

    unparseable_count = F.col("quotes") - F.col("missing") - F.col("readable")
    return (
        cast_chain_columns(chain.withColumns(missing_flags))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("quotes"),
            F.array(*map(profile_field, QUOTE_FIELDS)).alias("tallies"),
        )
        .select("symbol", "quotes", F.inline("tallies"))
        .withColumn("unreadable", unparseable_count)
        .select(
            "symbol",
            "field",
            "quotes",
            "missing",
            "unreadable",
            "readable",
            "zeros",
            "negatives",
        )
    )


def find_lookup_key_issues(
    quotes: DataFrame, prices: DataFrame, macro: DataFrame
) -> DataFrame:
    """Find price and indicator keys that are `repeated`, or referenced by quotes but `absent`."""

    def build_key(source: str, symbol: Column, date_column: str) -> Column:
        return F.struct(
            F.lit(source).alias("source"),
            symbol.alias("symbol"),
            F.col(date_column).alias("lookup_date"),
        )

    def select_keys(
        table: DataFrame, is_quote: bool, *lookup_keys: Column
    ) -> DataFrame:
        return table.select(
            F.inline(F.array(*lookup_keys)), F.lit(is_quote).alias("is_quote")
        )

    row_symbol = F.col("symbol")
    empty_symbol = F.lit("")
    quote_keys = build_key("prices", row_symbol, "expire_date"), build_key(
        "macro", empty_symbol, "quote_date"
    )
    all_keys = union_all(
        [
            select_keys(quotes, True, *quote_keys),
            select_keys(prices, False, build_key("prices", row_symbol, "price_date")),
            select_keys(macro, False, build_key("macro", empty_symbol, "macro_date")),
        ]
    )
    lookup_row_count = F.count_if(~F.col("is_quote"))
    return (
        all_keys.filter(F.col("lookup_date").isNotNull())
        .groupBy("source", "symbol", "lookup_date")
        .agg(
            F.when(lookup_row_count == 0, "absent")
            .when(lookup_row_count > 1, "repeated")
            .alias("problem"),
            lookup_row_count.alias("copies"),
            F.count_if("is_quote").alias("quotes"),
        )
        .filter(F.col("problem").isNotNull())
    )


def reconcile_prices(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """Reconcile daily chain prices with official closes, recording the result in `status`."""
    chain_price = F.col("chain_price")
    close_price = F.col("close_price")
    excess_difference = (
        F.abs(chain_price - close_price) - F.abs(close_price) * PRICE_MATCH_TOLERANCE
    )
    status = (
        F.when(close_price.isNull(), "chain_only")
        .when(chain_price.isNull(), "close_only")
        .when(excess_difference > PRICE_TOLERANCE, "mismatch")
        .otherwise("match")
    )
    return join_daily_prices(
        compute_daily_underlying_prices(quotes), prices
    ).withColumn("status", status)


def summarize_suspect_premiums(legs: DataFrame) -> DataFrame:
    """Count legs and wins by underlying, side, bucket and premium check result (`finding`).

    The finding is the first match among `unpriced`, `not_positive`, `below_intrinsic` (less than
    the immediate exercise value), `unchecked` (no strike or underlying price) and `plausible`.
    """
    premium = F.col("premium")
    exercise_profit = buyer_profit(F.col("underlying_last"), F.col("strike"), premium)
    finding = (
        F.when(premium.isNull(), "unpriced")
        .when(premium <= 0, "not_positive")
        .when(exercise_profit > PRICE_TOLERANCE, "below_intrinsic")
        .when(exercise_profit.isNull(), "unchecked")
        .otherwise("plausible")
    )
    return legs.groupBy("symbol", "side", "moneyness", finding.alias("finding")).agg(
        F.count("*").alias("legs"),
        F.sum("long_win").alias("long_wins"),
        F.sum("short_win").alias("short_wins"),
    )


def settlement_coverage(legs: DataFrame) -> DataFrame:
    """Count legs by settlement source and outcome for each underlying, side and month."""
    source, pnl = F.col("settle_source"), F.col("pnl")
    conditions = {
        "from_chain": source == "chain",
        "from_close": source == "close",
        "unsettled": source == "none",
        "unpriced": (source != "none") & pnl.isNull(),
        "break_even": pnl == 0,
        "long_wins": pnl > 0,
        "short_wins": pnl < 0,
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return (
        filter_dated(legs)
        .groupBy("symbol", "side", F.trunc("quote_date", "month").alias("quote_month"))
        .agg(F.count("*").alias("legs"), *counts)
    )
