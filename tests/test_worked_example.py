"""Check job outputs against hand-calculated results for a twelve-quote dataset."""

from datetime import date

import pytest

from strikewise.domain import AtmBand, TradingRules
from strikewise.plans import evaluation, features, preparation, serving
from tests.markets import close, make_indicators, make_quote
from tests.support import collect_by_key, collect_rows, get_values, write_tables

DEC_1 = date(2021, 12, 1)
DEC_31 = date(2021, 12, 31)
JAN_3 = date(2022, 1, 3)
ITM, ATM, OTM = -1, 0, 1

# Per slice: the long and short win rates, the long and short labels, and the IV flag.
EXPECTED_OUTCOMES = {
    ("call", DEC_1, 30): (0.5, 0.25, ITM, OTM, 0),
    ("call", DEC_31, 31): (0, 0.5, ATM, ATM, 1),
    ("call", JAN_3, 32): (0.5, 0.5, ITM, ATM, 1),
    ("call", JAN_3, 60): (0, 0, ITM, ITM, 0),
    ("put", DEC_1, 30): (0, 1, ATM, ATM, 0),
    ("put", DEC_31, 31): (1, 0, ATM, ATM, 0),
    ("put", JAN_3, 32): (0, 1, ATM, ATM, 0),
    ("put", JAN_3, 60): (0, 0, ITM, ITM, 0),
}
# Per slice: the mean same-side, overall, ITM, ATM and OTM volumes.
EXPECTED_VOLUMES = {
    ("call", DEC_1, 30): (25, 27.5, 10, 25, 40),
    ("call", DEC_31, 31): (5, 7, 0, 8, 2),
    ("call", JAN_3, 32): (5, 10, 6, 4, 0),
    ("call", JAN_3, 60): (3, 6, 2, 0, 4),
    ("put", DEC_1, 30): (5, 25, 0, 6, 4),
    ("put", DEC_31, 31): (2, 7, 2, 2, 0),
    ("put", JAN_3, 32): (5, 10, 0, 8, 2),
    ("put", JAN_3, 60): (3, 6, 4, 0, 2),
}


@pytest.fixture(scope="module")
def feature_table(spark, worked_data):
    return collect_by_key(
        features.build_features(spark, worked_data), "strategy", "quote_date", "dte"
    )


def test_settlement_prefers_chain_price_and_requires_exact_date(spark, worked_data):
    settled = collect_by_key(preparation.settle_quotes(spark, worked_data), "quote_id")
    assert 5 not in settled
    assert [
        get_values(settled[quote_id], "settle_price", "settle_source")
        for quote_id in (1, 6, 8, 10)
    ] == [
        (110, "chain"),
        (100, "close"),
        (104, "close"),
        (None, "none"),
    ]


def test_zero_or_null_pnl_is_not_a_win(spark, worked_data):
    legs = collect_by_key(
        preparation.leg_profit_labels(spark, worked_data), "quote_id", "side"
    )
    outcomes = {
        key: get_values(row, "pnl", "long_win", "short_win")
        for key, row in legs.items()
    }
    assert outcomes[1, "call"] == (8, 1, 0)
    assert outcomes[1, "put"] == (-1, 0, 1)
    assert outcomes[2, "call"] == (0, 0, 0)
    assert (
        outcomes[7, "call"]
        == outcomes[10, "call"]
        == outcomes[10, "put"]
        == (None, 0, 0)
    )


def test_mean_iv_includes_untraded_and_excludes_short_dated_legs(spark, worked_data):
    legs = collect_by_key(
        preparation.flag_high_iv(spark, worked_data), "quote_id", "side"
    )
    assert get_values(legs[3, "call"], "iv", "mean_iv", "iv_high") == (None, 0.375, 0)
    assert get_values(legs[1, "put"], "mean_iv", "iv_high") == (4.25 / 11, 1)


def test_atm_band_bounds_are_inclusive(spark, worked_data):
    legs = collect_by_key(
        preparation.traded_legs(spark, worked_data), "quote_id", "side"
    )
    assert [legs[quote_id, "call"]["moneyness"] for quote_id in (1, 2, 3, 4)] == [
        "ITM",
        "ATM",
        "ATM",
        "OTM",
    ]
    assert not {(2, "put"), (4, "put"), (11, "call"), (11, "put")} & set(legs)


@pytest.mark.parametrize("side, day, dte", EXPECTED_OUTCOMES)
def test_slice_features_and_labels_match_expected(feature_table, side, day, dte):
    long, short = (
        feature_table[f"{position}_{side}", day, dte] for position in ("long", "short")
    )
    outcome = (
        long["win_rate"],
        short["win_rate"],
        long["label"],
        short["label"],
        long["iv_flag"],
    )
    volume_cols = (
        "avg_volume",
        "avg_overall_volume",
        "itm_volume",
        "atm_volume",
        "otm_volume",
    )
    assert outcome == EXPECTED_OUTCOMES[side, day, dte]
    assert (
        get_values(long, *volume_cols)
        == get_values(short, *volume_cols)
        == EXPECTED_VOLUMES[side, day, dte]
    )
    assert long["split"] == ("test" if day == JAN_3 else "train")


def test_missing_indicators_are_forward_filled_from_slices_not_macro_table(
    feature_table,
):
    filled = {
        (day, row["gdp"], row["m1"]) for (_, day, _), row in feature_table.items()
    }
    assert filled == {(DEC_1, 1, 1), (DEC_31, 1, 2), (JAN_3, 1, 2)}


def test_empty_predicted_bucket_counts_as_misclassification_not_loss(
    spark, worked_data
):
    results = collect_by_key(
        evaluation.backtest_stored_models(spark, worked_data), "strategy"
    )
    metric_cols = (
        "test_accuracy",
        "p_random",
        "p_model",
        "test_slices",
        "chosen_slices",
    )
    assert get_values(results["long_call"], *metric_cols) == (0.5, 0.25, 1.0, 2, 1)
    assert get_values(results["short_put"], *metric_cols) == (None, 0.5, None, 2, 0)


def test_requests_match_next_quote_date_and_break_ties_by_shorter_tenor(
    spark, worked_data
):
    recommendations = collect_by_key(
        serving.recommend_from_stored_models(spark, worked_data), "request_id"
    )
    assert {
        key: get_values(row, "status", "quote_date", "dte")
        for key, row in recommendations.items()
    } == {
        1: ("ok", DEC_1, 30),
        2: ("ok", DEC_31, 31),
        3: ("ok", JAN_3, 32),
        4: ("ok", JAN_3, 60),
        5: ("no_quote_date", None, None),
        6: ("invalid", None, None),
    }
    assert recommendations[4]["message"] == "Buy ATM call options."


def test_custom_trading_rules_override_defaults(spark, worked_data):
    rules = TradingRules(min_dte=29, band=AtmBand(0.95, 1.05), last_train_date=DEC_1)
    legs = collect_by_key(
        preparation.traded_legs(spark, worked_data, rules), "quote_id", "side"
    )
    assert [legs[quote_id, "call"]["moneyness"] for quote_id in (2, 3, 5)] == [
        "ITM",
        "OTM",
        "ATM",
    ]
    slices = collect_rows(features.binarize_iv_share(spark, worked_data, rules))
    assert {row["quote_date"] for row in slices if row["split"] == "train"} == {DEC_1}


def test_negative_volume_is_preserved_only_in_single_bucket_slices(spark, tmp_path):
    chain = [
        make_quote(1, c_volume="-4", p_volume="-4"),
        make_quote(2, strike=50.0, p_volume="0"),
    ]
    data_dir = write_tables(tmp_path, option_chain=chain)
    volumes = collect_by_key(features.pivot_bucket_volume(spark, data_dir), "side")
    assert (volumes["call"]["atm_volume"], volumes["put"]["atm_volume"]) == (0, -4)


@pytest.mark.parametrize(
    "conflict, message",
    [
        (
            {"underlying_prices": [close("2021-12-31", 1.0), close("2021-12-31", 2.0)]},
            "Conflicting closing prices for ACME 2021-12-31",
        ),
        (
            {
                "macro_daily": [
                    make_indicators("2021-12-01", 1.0, m2=m2) for m2 in (1.0, None)
                ]
            },
            "Conflicting indicators for 2021-12-01",
        ),
    ],
)
def test_conflicting_lookup_rows_fail_the_job(spark, tmp_path, conflict, message):
    data_dir = write_tables(tmp_path, option_chain=[make_quote(1)], **conflict)
    with pytest.raises(Exception, match=message):
        preparation.prepare_legs(spark, data_dir)
