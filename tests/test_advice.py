"""Tests for the rules that map outlooks and model predictions to trades."""

from itertools import product

from strikewise.domain import BUCKETS, STRATEGIES
from strikewise.operators.advice import choose_trade
from strikewise.plans import serving
from strikewise.sources.tables import input_path
from tests.markets import node, make_request
from tests.support import (
    collect_by_key,
    create_df,
    collect_rows,
    get_values,
    write_tables,
)

CODES_SCHEMA = ", ".join(f"{strategy}_code int" for strategy in STRATEGIES)
CALL_DTE, PUT_DTE = 30.0, 45.0


def get_trades_for_cases(spark, cases):
    """Return the trade chosen for each tuple of outlook, put DTE and four strategy codes."""
    rows = [(case_no, "ok", CALL_DTE, *case) for case_no, case in enumerate(cases)]
    schema = f"n int, status string, call_dte double, outlook string, put_dte double, {CODES_SCHEMA}"
    trades = collect_rows(choose_trade(create_df(spark, rows, schema)).orderBy("n"))
    output_columns = ("status", "trade", "dte", "buy_moneyness", "sell_moneyness")
    return [get_values(row, *output_columns) for row in trades]


def test_single_strategy_outlooks_use_matching_model(spark):
    outlooks = ("Large positive", "Slight negative", "Large negative")
    assert get_trades_for_cases(
        spark, [(outlook, PUT_DTE, -1, 0, 1, None) for outlook in outlooks]
    ) == [
        ("ok", "long_call", CALL_DTE, "ITM", None),
        ("ok", "short_call", CALL_DTE, None, "ATM"),
        ("ok", "long_put", PUT_DTE, "OTM", None),
    ]


def test_slight_positive_outlook_uses_spread_only_when_buy_leg_is_below_sell_leg(spark):
    pairs = list(product((-1, 0, 1), repeat=2))
    trades = get_trades_for_cases(
        spark, [("Slight positive", PUT_DTE, *pair, None, 1) for pair in pairs]
    )
    for (buy, sell), trade in zip(pairs, trades, strict=True):
        spread = ("ok", "bull_spread", CALL_DTE, BUCKETS[buy + 1], BUCKETS[sell + 1])
        assert trade == (
            spread if buy < sell else ("ok", "short_put", PUT_DTE, None, "OTM")
        )


def test_missing_inputs_affect_status_only_when_required_by_trade(spark):
    cases = {
        ("Large negative", None, 0, 0, None, None): "no_slice",
        ("Slight positive", None, 0, 0, None, None): "no_slice",
        ("Slight positive", None, 0, 1, None, None): "ok",
        ("Slight positive", None, 0, None, None, None): "unscored",
        ("Slight positive", PUT_DTE, None, 0, 0, 0): "unscored",
        ("Large negative", PUT_DTE, 0, 0, None, 0): "unscored",
    }
    trades = get_trades_for_cases(spark, cases)
    assert [trade[0] for trade in trades] == list(cases.values())
    assert {trade[1:] for trade in trades if trade[0] != "ok"} == {(None,) * 4}


def test_serving_uses_custom_request_forest_and_output_paths(
    spark, worked_data, tmp_path, caplog
):
    custom_dir = write_tables(
        tmp_path / "elsewhere",
        requests=[make_request(7, outlook="Large negative"), make_request(8)],
        forest_nodes=[node("long_put", 1, shares=(0.0, 0.0, 1.0))],
    )
    serving.recommend_from_stored_models(
        spark,
        worked_data,
        str(tmp_path / "out"),
        requests_path=input_path(custom_dir, "requests"),
        forests_path=input_path(custom_dir, "forest_nodes"),
    )
    rows_by_id = collect_by_key(
        spark.read.parquet(str(tmp_path / "out" / "recommendations")), "request_id"
    )
    assert (rows_by_id[7]["message"], rows_by_id[8]["status"]) == (
        "Buy OTM put options.",
        "unscored",
    )
    assert "No stored forest for long_call" in caplog.text
