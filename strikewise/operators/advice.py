"""Trade recommendations based on a market outlook.

Requests are never scored directly. Each slice is scored once per strategy and volatility view to
build a lookup table with one row per underlying and day, which is then joined to the requests.
Scoring cost therefore scales with the number of requested days, not the number of requests.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikewise.domain import (
    BUCKET_KEY,
    DEFAULT_RULES,
    FEATURES,
    OUTLOOKS,
    POSITIONS,
    SIDES,
    SLICE_KEY,
    STRATEGIES,
    VOLATILITY_FLAGS,
    TradingRules,
)
from strikewise.functions.options import (
    map_values,
    decode_moneyness,
    explode_literals,
    strategy_name,
)
from strikewise.functions.text import recommendation_text
from strikewise.operators.history import time_split
from strikewise.operators.requests import (
    SYMBOL_DAY_KEY,
    is_ok,
    match_nearest_tenors,
    add_next_quote_date,
    build_quote_calendar,
    collect_daily_tenors,
    build_next_quote_date_lookup,
    validate_requests,
)
from strikewise.operators.slices import compute_bucket_stats
from strikewise.operators.spreads import CALL_SLICE_KEY, count_bull_spread_outcomes
from strikewise.runtime import Lookup, join_lookup, materialize, union_all

# Adds a `prediction` (null if unavailable) to rows with a `strategy` and the 16 features.
Predictor = Callable[[DataFrame], DataFrame]

TRADE_COLUMNS = ("trade", "buy_moneyness", "sell_moneyness")
ANSWER_COLUMNS = (
    "request_id",
    "status",
    "quote_date",
    "dte",
    *TRADE_COLUMNS,
    "message",
)
COMPARISON_COLUMNS = ("status", "quote_date", "dte", *TRADE_COLUMNS)
SHEET_KEY = (*SYMBOL_DAY_KEY, "horizon_days", "outlook", "volatility")
SHEET_VALUES = ("status", "dte", *TRADE_COLUMNS)
CONTRACTS_PER_ACTION = 5


def override_iv(df: DataFrame) -> DataFrame:
    """Override the stored `iv_flag` with the user's `volatility` view."""
    return df.withColumn("iv_flag", map_values(F.col("volatility"), VOLATILITY_FLAGS))


def _prediction_column(position: str, view: str) -> str:
    return f"{position}_{view.lower()}"


# Fields stored alongside `dte` for each tenor in the advice lookup.
PREDICTION_COLUMNS = tuple(
    _prediction_column(pos, view) for pos in POSITIONS for view in VOLATILITY_FLAGS
)


def _predict_views(slices: DataFrame, predict: Predictor) -> DataFrame:
    """Predict each slice's bucket per position and view, pivoted to columns such as `long_high`."""
    scenarios = (
        slices.select(*dict.fromkeys(SLICE_KEY + FEATURES))
        .withColumn("position", explode_literals(POSITIONS))
        .withColumn("volatility", explode_literals(tuple(VOLATILITY_FLAGS)))
        .withColumn("strategy", strategy_name(F.col("position")))
    )
    pivot_exprs = (
        F.expr(
            f"max(prediction) FILTER (WHERE position = '{position}' AND volatility = '{view}')"
        ).alias(_prediction_column(position, view))
        for position in POSITIONS
        for view in VOLATILITY_FLAGS
    )
    return predict(override_iv(scenarios)).groupBy(*SLICE_KEY).agg(*pivot_exprs)


def build_advice_lookup(slices: DataFrame, predict: Predictor) -> DataFrame:
    """Collect the tenors for each underlying and day, with the model predictions for each tenor."""
    return collect_daily_tenors(_predict_views(slices, predict), PREDICTION_COLUMNS)


def _unpack_matched_tenors(matched_df: DataFrame) -> DataFrame:
    """Flatten matched tenors into `<side>_dte` and the `<strategy>_code` for the row's view."""
    columns = {}
    for side in SIDES:
        tenor = F.col(f"{side}_match")
        columns[f"{side}_dte"] = tenor["dte"]
        for position in POSITIONS:
            code_by_view = {
                view: tenor[_prediction_column(position, view)]
                for view in VOLATILITY_FLAGS
            }
            columns[f"{position}_{side}_code"] = map_values(
                F.col("volatility"), code_by_view
            )
    return matched_df.withColumns(columns).drop("call_match", "put_match")


def choose_trade(df: DataFrame) -> DataFrame:
    """Select one of five trades from the `outlook` and the four strategies' bucket codes.

    A slightly positive outlook gets a bull spread if the long call is in a lower bucket than the
    short call, and a short put otherwise. `status` becomes `no_slice` if the side to trade has no
    slice that day, and `unscored` if a required code is missing for another reason. The trade is
    null unless `status` remains `ok`.
    """
    long_call, short_call, long_put, short_put = (
        F.col(f"{name}_code") for name in STRATEGIES
    )
    can_spread = long_call < short_call
    trade_by_outlook = {
        "Large positive": "long_call",
        "Slight positive": F.when(can_spread, "bull_spread").when(
            ~can_spread, "short_put"
        ),
        "Slight negative": "short_call",
        "Large negative": "long_put",
    }
    buy_codes = {"long_call": long_call, "bull_spread": long_call, "long_put": long_put}
    sell_codes = {
        "short_call": short_call,
        "bull_spread": short_call,
        "short_put": short_put,
    }

    trade, buy, sell = (F.col(name) for name in TRADE_COLUMNS)
    is_put_trade = trade.isin("long_put", "short_put")
    trades = df.withColumn(
        "trade", map_values(F.col("outlook"), trade_by_outlook)
    ).withColumns(
        {
            "side": F.when(is_put_trade, "put").otherwise("call"),
            "dte": F.when(is_put_trade, F.col("put_dte")).otherwise(F.col("call_dte")),
            "buy_moneyness": decode_moneyness(map_values(trade, buy_codes)),
            "sell_moneyness": decode_moneyness(map_values(trade, sell_codes)),
        }
    )
    status = (
        F.when(~is_ok(), F.col("status"))
        .when(F.col("dte").isNull(), "no_slice")
        .when(buy.isNull() & sell.isNull(), "unscored")
        .otherwise("ok")
    )
    return (
        trades.withColumn("status", status)
        .withColumns(
            {c: F.when(is_ok(), F.col(c)) for c in ("side", "dte", *TRADE_COLUMNS)}
        )
        .withColumn("message", recommendation_text(trade, buy, sell))
    )


def look_up_trades(dated_requests: DataFrame, advice_lookup: Lookup) -> DataFrame:
    """Look up trades for requests that have been assigned a quote date."""
    return choose_trade(
        _unpack_matched_tenors(
            match_nearest_tenors(advice_lookup.join_to(dated_requests))
        )
    )


def recommend(
    requests: DataFrame,
    slices: DataFrame,
    predict: Predictor,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the serving pipeline, returning one row per request with a trade or a failure `status`.

    `slices` holds the features and is read twice, so it should be stored or materialized.
    """
    next_quote_dates = build_next_quote_date_lookup(build_quote_calendar(slices), rules)
    dated_requests = materialize(
        add_next_quote_date(validate_requests(requests, rules), next_quote_dates)
    )
    requested_slices = join_lookup(
        slices,
        dated_requests.select(*SYMBOL_DAY_KEY).distinct(),
        SYMBOL_DAY_KEY,
        "semi",
    )
    return look_up_trades(
        dated_requests,
        Lookup(build_advice_lookup(requested_slices, predict), SYMBOL_DAY_KEY),
    )


def as_answers(recommendations: DataFrame, *extra: str) -> DataFrame:
    """Select the user-facing columns. Requests without a trade report only their `status`."""
    masked_df = recommendations.withColumn(
        "quote_date", F.when(is_ok(), F.col("quote_date"))
    )
    return masked_df.select(*ANSWER_COLUMNS, *extra)


def compare_answers(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the new answers with the old values in `previous_` columns and a `changed` flag."""
    previous_df = old_df.selectExpr(
        "request_id", *(f"{n} AS previous_{n}" for n in COMPARISON_COLUMNS)
    )
    changed_expr = " OR ".join(
        f"{name} IS DISTINCT FROM previous_{name}" for name in COMPARISON_COLUMNS
    )
    return new_df.join(previous_df, "request_id").withColumn(
        "changed", F.expr(changed_expr)
    )


def build_trade_sheet(advice_lookup: DataFrame) -> DataFrame:
    """Recommend a trade for every outlook and volatility view, using each call tenor as a horizon."""
    scenarios = (
        match_nearest_tenors(
            advice_lookup.withColumn("horizon_days", F.explode("call_tenors.dte"))
        )
        .withColumn("outlook", explode_literals(OUTLOOKS))
        .withColumn("volatility", explode_literals(tuple(VOLATILITY_FLAGS)))
        .withColumn("status", F.lit("ok"))
    )
    return choose_trade(_unpack_matched_tenors(scenarios)).select(
        *SHEET_KEY, *SHEET_VALUES
    )


def diff_trade_sheets(old_lookup: DataFrame, new_lookup: DataFrame) -> DataFrame:
    """Diff the trade sheets of two advice lookups into `insert`, `update` and `delete` rows."""
    old_sheet, new_sheet = (
        build_trade_sheet(lookup).select(
            *SHEET_KEY, F.struct(*SHEET_VALUES).alias(name)
        )
        for name, lookup in (("old", old_lookup), ("new", new_lookup))
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    changes = new_sheet.join(old_sheet, list(SHEET_KEY), "full").filter(
        "old IS DISTINCT FROM new"
    )
    return changes.select(*SHEET_KEY, change_type.alias("change"), "new.*")


def iv_view_sensitivity(slices: DataFrame, predict: Predictor) -> DataFrame:
    """Count slices per strategy and pair of predictions under low and high volatility views."""

    def get_prediction(view: str) -> Column:
        return map_values(
            F.col("position"),
            {p: F.col(_prediction_column(p, view)) for p in POSITIONS},
        )

    return (
        _predict_views(slices, predict)
        .withColumn("position", explode_literals(POSITIONS))
        .groupBy(
            strategy_name(F.col("position")).alias("strategy"),
            get_prediction("Low").alias("low_prediction"),
            get_prediction("High").alias("high_prediction"),
        )
        .agg(F.count("*").alias("slices"))
        .dropna()
        .withColumn(
            "share",
            F.col("slices") / F.sum("slices").over(Window.partitionBy("strategy")),
        )
    )


def recommended_contracts(
    recommendations: DataFrame, legs: DataFrame, top_n: int = CONTRACTS_PER_ACTION
) -> DataFrame:
    """Return the top contracts by volume in each request's buy and sell buckets, ranked in `place`."""
    buckets = F.create_map(
        F.lit("buy"), "buy_moneyness", F.lit("sell"), "sell_moneyness"
    )
    actions = materialize(
        recommendations.select(
            "request_id", *SLICE_KEY, F.explode(buckets).alias("action", "moneyness")
        ).filter(F.col("moneyness").isNotNull())
    )
    valid_legs = legs.filter(
        F.col("strike").isNotNull() & F.col("expire_date").isNotNull()
    )
    latest_quotes = (
        join_lookup(
            valid_legs, actions.select(*BUCKET_KEY).distinct(), BUCKET_KEY, "semi"
        )
        .groupBy(*BUCKET_KEY, "expire_date", "strike")
        .agg(
            *(F.max_by(name, "quote_id").alias(name) for name in ("premium", "volume"))
        )
    )
    # Spark also applies this limit before the shuffle, so no task receives a large bucket in full.
    volume_window = Window.partitionBy(*BUCKET_KEY).orderBy(
        F.desc("volume"), "strike", "expire_date"
    )
    ranked_df = latest_quotes.withColumn("place", F.row_number().over(volume_window))
    return join_lookup(
        actions, ranked_df.filter(F.col("place") <= top_n), BUCKET_KEY, "inner"
    ).select(
        "request_id",
        "action",
        "place",
        "side",
        "expire_date",
        "strike",
        "premium",
        "volume",
    )


def _compute_trade_win_rates(legs: DataFrame) -> DataFrame:
    """Compute the realised `win_rate` of every candidate trade on these legs' slices."""
    is_long = F.col("position") == "long"
    single_leg_trades = (
        compute_bucket_stats(legs)
        .withColumn("position", explode_literals(POSITIONS))
        .withColumns(
            {
                "trade": strategy_name(F.col("position")),
                "buy_moneyness": F.when(is_long, F.col("moneyness")),
                "sell_moneyness": F.when(~is_long, F.col("moneyness")),
                "win_rate": F.expr(
                    "if(position = 'long', long_win_rate, short_win_rate)"
                ),
            }
        )
    )
    spreads = count_bull_spread_outcomes(legs).withColumn("trade", F.lit("bull_spread"))
    return union_all([single_leg_trades, spreads]).select(
        *CALL_SLICE_KEY, _trade_key(), "win_rate"
    )


def _trade_key() -> Column:
    return F.concat_ws(" ", *TRADE_COLUMNS).alias("trade_key")


def recommendation_outcomes(
    recommendations: DataFrame, legs: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the `advised` and `tradable` counts and `p_profit` per trade, view and split."""
    advice_counts = materialize(
        recommendations.groupBy(*SLICE_KEY, "trade", _trade_key(), "volatility").count()
    ).filter(F.col("trade").isNotNull())
    advised_legs = join_lookup(
        legs, advice_counts.select(*SLICE_KEY).distinct(), SLICE_KEY, "semi"
    )
    outcomes = advised_legs.select(
        *BUCKET_KEY, "bucket_code", "volume", "pnl", "long_win", "short_win"
    )
    win_rates = _compute_trade_win_rates(materialize(outcomes))

    request_count = F.col("count")
    win_rate = F.col("win_rate")
    tradable_count = F.sum(F.when(win_rate.isNotNull(), request_count).otherwise(0))
    return (
        time_split(advice_counts, rules)
        .join(win_rates, [*CALL_SLICE_KEY, "trade_key"], "left")
        .groupBy("trade", "volatility", "split")
        .agg(
            F.sum(request_count).alias("advised"),
            tradable_count.alias("tradable"),
            F.try_divide(F.sum(request_count * win_rate), tradable_count).alias(
                "p_profit"
            ),
        )
    )
