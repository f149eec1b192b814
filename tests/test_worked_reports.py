"""Check backtests, recommendations and reports against hand-calculated rows for twelve quotes."""

import math
from datetime import date
from functools import partial

import pytest

from strikewise.cli import discover_jobs
from tests.markets import (
    close,
    make_delivery,
    make_indicators,
    node,
    make_quote,
    make_request,
    build_worked_example,
)
from tests.support import run_concurrently, write_tables

DEC_1 = date(2021, 12, 1)
DEC_31 = date(2021, 12, 31)
JAN_1, JAN_3 = date(2022, 1, 1), date(2022, 1, 3)
JAN_31 = date(2022, 1, 31)
FEB_4 = date(2022, 2, 4)
ITM, ATM, OTM = -1, 0, 1

# The long call forest predicts ITM up to 45 DTE and ATM beyond, the short call forest ITM for low
# IV and OTM for high IV, and the short put forest always ATM. Long puts have no forest.
FORESTS = [
    *build_worked_example()["forest_nodes"],
    node("short_call", 1, "iv_flag", 0.5),
    node("short_call", 2, shares=(1.0, 0.0, 0.0)),
    node("short_call", 3, shares=(0.0, 0.0, 1.0)),
    node("short_put", 1, shares=(0.0, 1.0, 0.0)),
]
MARKET_JOBS = """roll_positions recommended_contracts recommendation_outcomes
    backtest_breakdown confusion_matrix daily_trade_sheet iv_view_sensitivity walk_forward_backtest
    relabel_after_new_prices check_lookup_dates reconcile_underlying_prices settlement_coverage
    label_balance split_leakage_report feature_drift moneyness_band_sweep strategy_payoff_summary
    backtest_settled_only recommend_from_stored_advice merge_macro_deliveries""".split()
EDGE_CASE_JOBS = (
    """roll_positions recommended_contracts backtest_breakdown chain_quality_report
    split_leakage_report""".split()
)


def market() -> dict:
    tables = build_worked_example()
    tables["underlying_prices"] += [
        *(
            close("2022-01-31", 100.0),
            close("2022-01-03", 100.5),
            close("2021-12-01", math.nan),
        )
    ]
    tables["macro_daily"].append(make_indicators("2022-01-02", 9.0))
    header = "Date,Unemployment_rate,GDP,M1,M2,Fed_target_rate,CCPI,10y_tb_yield"
    header += ",Umich_inflation_expectation\n"
    return tables | {
        "forest_nodes": FORESTS,
        "requests": [
            *[make_request(1)] * 2,
            make_request(2, "2021-12-31"),
            make_request(3, outlook="Slight positive"),
            make_request(
                4, "2022-01-03", 32.0, outlook="Slight positive", volatility="Low"
            ),
            make_request(5, "2022-01-03", 60.0, volatility="Low"),
            make_request(6, outlook="Slight negative", volatility="Low"),
            make_request(7, outlook="Large negative"),
            make_request(8, symbol="acme"),
            make_request(9, horizon=0.0),
        ],
        "vendor_files": [
            make_delivery(
                1,
                "prices",
                "Date,Close\n2021-12-31,50\n2022-03-04,105\n2022-02-04,null",
            ),
            make_delivery(
                2,
                "macro",
                f"{header}2021-12-01,5,,,,,,,\n2022-01-02,,,,,,,,#N/A",
                hour=1,
            ),
            make_delivery(
                3,
                "macro",
                f"{header}2021-12-01,6,7,,,,,,\n2022-01-03,,8,,,,,,\n,1,,,,,,,",
            ),
        ],
    }


def edges() -> dict:
    """Build edge cases: tied contracts, a DTE that rounds up, boundary tenors and invalid values."""
    contracts = [
        {"strike": 80.0, "c_volume": "5"},
        {"strike": 70.0, "c_volume": "5", "expire_date": "2022-01-01"},
        {"strike": 70.0, "c_volume": "5"},
        {"strike": 60.0, "c_volume": "99", "c_last": " "},
        {"strike": 60.0, "c_volume": "2", "c_last": "N/A"},
        {"strike": 50.0, "c_last": "0"},
        {"strike": 40.0, "c_iv": "3"},
        {"strike": 30.0, "c_volume": "100", "c_last": "-2", "expire_date": None},
    ]
    overrides = [contract | {"dte": 30.5} for contract in contracts] + [
        {"quote_date": "2021-12-31"}
    ]
    overrides += [
        {"quote_date": "2022-01-01", "dte": dte, "c_iv": "11"}
        for dte in (180.0, 90.0, 89.9)
    ]
    return {
        "option_chain": [
            make_quote(quote_id, **fields) for quote_id, fields in enumerate(overrides)
        ],
        "macro_daily": [make_indicators("2021-12-01", 1.0)],
        "forest_nodes": FORESTS[:3],
        "requests": [make_request(1)],
    }


@pytest.fixture(scope="module")
def ran(spark, tmp_path_factory):
    """Run the jobs and return a function that looks up a job's output rows.

    The function returns the rows matching a prefix of values as a set of tuples, with the prefix
    removed.
    """
    tasks = {}
    for build_tables, job_names in ((market, MARKET_JOBS), (edges, EDGE_CASE_JOBS)):
        data_dir = write_tables(tmp_path_factory.mktemp("worked"), **build_tables())
        tasks |= {
            (name, build_tables): partial(discover_jobs()[name], spark, data_dir)
            for name in job_names
        }
    futures = run_concurrently(tasks)

    def get_rows(job_name, *prefix, dataset=market):
        rows = [
            tuple(map(rounded, row.values()))
            for row in futures[job_name, dataset].result()
        ]
        assert len(set(rows)) == len(rows)
        return {row[len(prefix) :] for row in rows if row[: len(prefix)] == prefix}

    return get_rows


def rounded(value):
    return round(value, 4) if isinstance(value, float) else value


def test_positions_roll_at_expiry_even_when_predicted_bucket_is_empty(ran):
    assert ran("roll_positions") == {
        ("long_call", "ACME", 1, DEC_1, 30, ITM, 1, 1),
        ("long_call", "ACME", 2, DEC_31, 31, ITM, None, 1),
        ("short_call", "ACME", 1, DEC_1, 30, ITM, 0, 0),
        ("short_call", "ACME", 2, DEC_31, 31, OTM, 0, 0),
        ("short_put", "ACME", 1, DEC_1, 30, ATM, 1, 1),
        ("short_put", "ACME", 2, DEC_31, 31, ATM, 0, 0.5),
    }
    assert ran("roll_positions", "long_call", "ACME", dataset=edges) == {
        (1, DEC_1, 30.5, ITM, 0.625, 0.625),
        (2, JAN_1, 89.9, ATM, 0, 0.3125),
    }


def test_contracts_match_recommended_buckets_and_break_ties_by_strike_and_expiry(ran):
    assert ran("recommended_contracts") == {
        (1, "buy", 1, "call", DEC_31, 90, 12, 10),
        (3, "buy", 1, "call", DEC_31, 90, 12, 10),
        (3, "sell", 1, "call", DEC_31, 120, 1, 40),
        (4, "sell", 1, "put", FEB_4, 100, 3, 8),
        (6, "sell", 1, "call", DEC_31, 90, 12, 10),
    }
    assert ran("recommended_contracts", 1, "buy", dataset=edges) == {
        (1, "call", DEC_31, 70, 1, 5),
        (2, "call", JAN_1, 70, 1, 5),
        (3, "call", DEC_31, 80, 1, 5),
        (4, "call", DEC_31, 60, None, 2),
        (5, "call", DEC_31, 40, 1, 1),
    }


def test_recommendation_for_untraded_bucket_is_counted_without_outcome(ran):
    assert ran("recommendation_outcomes") == {
        ("long_call", "High", "train", 2, 1, 1),
        ("long_call", "Low", "test", 1, 0, None),
        ("bull_spread", "High", "train", 1, 1, 1),
        ("short_call", "Low", "train", 1, 1, 0),
        ("short_put", "Low", "test", 1, 1, 1),
    }


def test_stored_advice_returns_expected_statuses_and_trades(ran):
    assert {row[:-1] for row in ran("recommend_from_stored_advice")} == {
        (1, "ok", DEC_1, 30, "long_call", "ITM", None),
        (2, "ok", DEC_31, 31, "long_call", "ITM", None),
        (3, "ok", DEC_1, 30, "bull_spread", "ITM", "OTM"),
        (4, "ok", JAN_3, 32, "short_put", None, "ATM"),
        (5, "ok", JAN_3, 60, "long_call", "ATM", None),
        (6, "ok", DEC_1, 30, "short_call", None, "ITM"),
        (7, "unscored", *[None] * 5),
        (8, "no_quote_date", *[None] * 5),
        (9, "invalid", *[None] * 5),
    }


def test_settled_backtest_excludes_unsettled_slices(ran):
    assert ran("backtest_settled_only") == {
        ("long_call", 0.5, 1, 0.5, 1, 1, 1, 1),
        ("short_call", 0, 0, 0.5, None, 1, 0, 1),
        ("long_put", None, None, 0, None, 1, 0, 1),
        ("short_put", 1, 1, 1, 1, 1, 1, 1),
    }


def test_backtest_breakdown_groups_by_symbol_month_and_tenor(ran):
    segments = [("symbol", "ACME"), ("month", "2022-01"), ("tenor", "near")]
    metrics = {
        "long_call": (2, 2, 1, 0.5, 0.25, 1),
        "short_call": (2, 2, 1, 0.5, 0.25, 0),
        "long_put": (2, 0, 0, None, 0, None),
        "short_put": (2, 2, 1, 0.5, 0.5, 1),
    }
    assert ran("backtest_breakdown") == {
        (s, *segment, *metrics[s]) for s in metrics for segment in segments
    }
    tenor_rows = ran("backtest_breakdown", "long_call", "tenor", dataset=edges)
    assert {row[:2] for row in tenor_rows} == {("near", 1), ("middle", 1), ("far", 1)}


def test_confusion_matrix_has_all_nine_cells(ran):
    assert len(ran("confusion_matrix")) == 3 * 2 * 9
    assert ran("confusion_matrix", "long_call", "train") == {
        *((ITM, ITM, 1, 1, 0.5), (ITM, ATM, 0, 0, None), (ITM, OTM, 0, 0, None)),
        *((ATM, ITM, 1, 1, 0.5), (ATM, ATM, 0, 0, None), (ATM, OTM, 0, 0, None)),
        *((OTM, ITM, 0, None, 0), (OTM, ATM, 0, None, None), (OTM, OTM, 0, None, None)),
    }


def test_trade_sheet_has_eight_scenarios_per_call_slice(ran):
    assert len(ran("daily_trade_sheet")) == 4 * 8
    assert ran("daily_trade_sheet", "ACME", JAN_3, 60) == {
        ("Large positive", "High", "ok", 60, "long_call", "ATM", None),
        ("Large positive", "Low", "ok", 60, "long_call", "ATM", None),
        ("Slight positive", "High", "ok", 60, "bull_spread", "ATM", "OTM"),
        ("Slight positive", "Low", "ok", 60, "short_put", None, "ATM"),
        ("Slight negative", "High", "ok", 60, "short_call", None, "OTM"),
        ("Slight negative", "Low", "ok", 60, "short_call", None, "ITM"),
        ("Large negative", "High", "unscored", None, None, None, None),
        ("Large negative", "Low", "unscored", None, None, None, None),
    }


def test_iv_view_affects_only_forests_that_split_on_iv_flag(ran):
    assert ran("iv_view_sensitivity") == {
        ("long_call", ITM, ITM, 3, 0.75),
        ("long_call", ATM, ATM, 1, 0.25),
        ("short_call", ITM, OTM, 4, 1),
        ("short_put", ATM, ATM, 4, 1),
    }


def test_new_closing_prices_relabel_only_slices_without_chain_settlement(ran):
    rows = ran("relabel_after_new_prices")
    assert len(rows) == 16
    assert {row[:-1] for row in rows if row[-1]} == {
        ("long_call", "ACME", JAN_3, 60, ITM, ITM, 0, 1),
        ("short_call", "ACME", JAN_3, 60, ITM, OTM, 0, 1),
        ("short_put", "ACME", JAN_3, 60, ITM, ITM, 0, 1),
    }


def test_macro_merge_upserts_latest_non_null_value_per_indicator(ran):
    assert ran("merge_macro_deliveries") == {
        (DEC_1, 5, 7, *[1] * 6, "updated"),
        (DEC_31, 2, None, *[2] * 6, "kept"),
        (date(2022, 1, 2), *[9] * 8, "kept"),
        (JAN_3, None, 8, *[None] * 6, "inserted"),
    }


def test_quality_report_distinguishes_missing_from_unparseable_values(ran):
    report = partial(ran, "chain_quality_report", "ACME", dataset=edges)
    assert len(report()) == 11
    assert report("c_last") == {(12, 1, 1, 10, 1, 1)}
    assert report("expire_date") == {(12, 1, 0, 11, 0, 0)}


def test_reports_duplicate_and_missing_lookup_dates(ran):
    assert ran("check_lookup_dates") == {
        ("prices", "ACME", JAN_31, "repeated", 2, 2),
        ("prices", "ACME", date(2022, 3, 4), "absent", 0, 3),
        ("macro", "", date(2022, 1, 2), "repeated", 2, 0),
        ("macro", "", JAN_3, "absent", 0, 5),
    }


def test_reconciles_chain_and_closing_prices_by_date(ran):
    assert ran("reconcile_underlying_prices", "ACME") == {
        (DEC_1, 100, None, "chain_only"),
        (DEC_31, 110, 999, "mismatch"),
        (JAN_3, 100, 100.5, "match"),
        (JAN_31, None, 100, "close_only"),
        (FEB_4, None, 104, "close_only"),
    }


def test_settlement_coverage_counts_legs_by_source_and_outcome(ran):
    assert ran("settlement_coverage", "ACME") == {
        ("call", DEC_1, 6, 4, 2, 0, 1, 1, 2, 2),
        ("put", DEC_1, 4, 2, 2, 0, 0, 0, 2, 2),
        ("call", JAN_1, 4, 0, 2, 2, 0, 0, 1, 1),
        ("put", JAN_1, 4, 0, 2, 2, 0, 0, 0, 2),
    }


def test_label_balance_counts_ties_and_slices_without_wins(ran):
    assert ran("label_balance", "long_call") == {
        ("train", ITM, 1, 0.5, 0, 0, 0),
        ("train", ATM, 1, 0.5, 1, 0, 1),
        ("test", ITM, 2, 1, 1, 0, 1),
    }
    assert ran("label_balance", "short_put") == {
        ("train", ATM, 2, 1, 2, 0, 1),
        ("test", ATM, 1, 0.5, 1, 0, 0),
        ("test", ITM, 1, 0.5, 1, 0, 1),
    }


def test_reports_split_leakage_from_expiry_dates_and_mean_iv(ran):
    assert ran("split_leakage_report", "ACME") == {
        ("call", 6, 2, 1, 0.375, 0.35, 0),
        ("put", 4, 2, 1, 0.3864, 0.4167, 0),
    }
    assert ran("split_leakage_report", "ACME", "call", dataset=edges) == {
        (9, 2, 1, 3.6667, 1.2222, 1)
    }


def test_drift_counts_test_values_strictly_outside_the_train_range(ran):
    assert len(ran("feature_drift")) == 2 * 16
    assert ran("feature_drift", "call", "dte") == {(2, 2, 0, 30.5, 46, 30, 31, 2)}
    assert ran("feature_drift", "put", "underlying_last") == {
        (2, 2, 0, 105, 100, 100, 110, 0)
    }


def test_narrower_atm_band_reclassifies_legs_as_itm_or_otm(ran):
    assert ran("moneyness_band_sweep", 2, "long_call") == {
        *(("ITM", 3, 4, 0.5, 3), ("ATM", 2, 2, 0, 1), ("OTM", 3, 4, 0.1667, 0))
    }
    assert ran("moneyness_band_sweep", 6, "long_call") == {
        *(("ITM", 3, 3, 0.6667, 3), ("ATM", 3, 4, 0.1667, 1), ("OTM", 3, 3, 0, 0))
    }


def test_long_and_short_payoffs_are_symmetric(ran):
    summary = partial(ran, "strategy_payoff_summary")
    assert summary("long_call", "ALL", "ALL") == {(10, 7, 0.3, 1.1429, -3, 8)}
    assert summary("short_call", "ALL", "ALL") == {(10, 7, 0.3, -1.1429, -8, 3)}
    assert summary("long_call", "ITM") == {
        ("High", 2, 2, 1, 5.5, 3, 8),
        ("Low", 1, 0, 0, None, None, None),
        ("ALL", 3, 2, 0.6667, 5.5, 3, 8),
    }
