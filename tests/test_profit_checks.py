"""Test the profit rate sanity checks against hand-computed results on synthetic data."""

from strikewise.operators.backtest import (
    backtest_by_confidence,
    compute_fixed_bucket_baselines,
)
from strikewise.operators.quality import summarize_suspect_premiums
from tests.support import create_df

ITM, ATM, OTM = -1, 0, 1
SCORED_SCHEMA = """split string, label bigint, prediction bigint, p_itm double, p_atm double, p_otm double,
    win_rate double, itm_rate double, atm_rate double, otm_rate double"""
SLICES = [
    ("test", ITM, ITM, 0.1 + 0.7, 0.1, 0.1, 0.75, 1.0, 0.5, None),
    ("test", ITM, ATM, 0.1, 0.85, 0.05, 0.25, 0.5, 0.0, 0.25),
    ("test", ATM, OTM, 0.3, 0.3, 0.4, 1.0, None, 1.0, None),
    ("test", ATM, None, None, None, None, 1.0, 1.0, 1.0, 1.0),
    ("train", ATM, ATM, 0.0, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0),
]


def create_scored_df(spark):
    return create_df(spark, SLICES, SCORED_SCHEMA).selectExpr(
        "'long_call' AS strategy", "*"
    )


def test_fixed_bucket_baseline_is_compared_with_model_only_where_both_traded(spark):
    assert set(
        compute_fixed_bucket_baselines(create_scored_df(spark))
        .drop("strategy")
        .collect()
    ) == {
        ("ITM", 2, 1, 0.75, 0.5),
        ("ATM", 2, 1, 0.25, 0.5),
        ("OTM", 1, 0, 0.25, 0.0),
    }


def test_confidence_binning_tolerates_floating_point_error_at_bin_edge(spark):
    bins_df = backtest_by_confidence(create_scored_df(spark)).select(
        "confidence",
        "test_slices",
        "chosen_slices",
        "test_accuracy",
        "p_random",
        "p_model",
    )
    assert set(bins_df.collect()) == {
        (0.8, 2, 2, 0.5, 0.5, 0.5),
        (0.4, 1, 0, 0.0, 1.0, None),
    }


def test_premium_is_suspect_only_below_intrinsic_value(spark):
    rows = [
        ("call", 90.0, 9.0, 1),
        ("call", 90.1, 9.9, 0),
        ("call", None, 0.0, 0),
        ("call", None, 1.0, 0),
        ("put", 110.0, None, 0),
        *[("put", 110.0, 9.0, 1), ("put", 110.0, 9.0, 0)],
        ("put", 90.0, 0.01, 0),
    ]
    legs_df = create_df(
        spark, rows, "side string, strike double, premium double, long_win bigint"
    )
    constants = (
        "'ACME' AS symbol",
        "'ITM' AS moneyness",
        "100D AS underlying_last",
        "0 short_win",
    )
    summary_df = summarize_suspect_premiums(legs_df.selectExpr("*", *constants))
    assert set(summary_df.select("side", "finding", "legs", "long_wins").collect()) == {
        ("call", "below_intrinsic", 1, 1),
        ("call", "plausible", 1, 0),
        ("call", "not_positive", 1, 0),
        ("call", "unchecked", 1, 0),
        ("put", "unpriced", 1, 0),
        ("put", "below_intrinsic", 2, 1),
        ("put", "plausible", 1, 0),
    }
