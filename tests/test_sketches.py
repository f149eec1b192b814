"""Compare sketch-based estimates with exact values."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strikewise.operators.sketches import (
    IV_PERCENTILES,
    PAYOFF_PERCENTILES,
    estimate_contract_counts,
)
from strikewise.plans import reports
from tests.support import collect_by_key, run_sql_definition, get_values


@pytest.fixture(params=["awkward_data", "medium_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_ranks_are_close(
    result_df, exact_rows, key, column, percentiles, max_rank_error_pct
):
    groups = defaultdict(list)
    for row in exact_rows:
        if row[column] is not None:
            groups[get_values(row, *key)].append(row[column])
    estimates = collect_by_key(result_df, *key, "pct")
    assert set(estimates) == {(*group, pct) for group in groups for pct in percentiles}
    for (*group, pct), row in estimates.items():
        values, estimate = groups[tuple(group)], row[column]
        tolerance = len(values) * max_rank_error_pct / 100 + 1
        assert row["n"] == len(values)
        assert (
            sum(value < estimate - 1e-7 for value in values)
            <= len(values) * pct / 100 + tolerance
        )
        assert (
            sum(value <= estimate + 1e-7 for value in values)
            >= len(values) * pct / 100 - tolerance
        )


def test_iv_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    result_df = reports.approx_iv_quantiles(spark, data_dir)
    legs = run_sql_definition("all_legs", data_dir)
    assert_ranks_are_close(
        result_df, legs, ("symbol", "side"), "iv", IV_PERCENTILES, 0.5
    )


def test_payoff_quantile_rank_error_is_within_a_tenth_of_a_percent(spark, data_dir):
    result_df = reports.approx_pnl_quantiles(spark, data_dir)
    payoffs = run_sql_definition("strategy_payoffs", data_dir)
    key = ("strategy", "moneyness")
    assert_ranks_are_close(result_df, payoffs, key, "payoff", PAYOFF_PERCENTILES, 0.1)


def test_monthly_and_overall_contract_counts_are_within_tolerance(spark, data_dir):
    contracts_by_group = defaultdict(list)
    for leg in run_sql_definition("traded_legs", data_dir):
        contract = get_values(leg, "symbol", "expire_date", "strike")
        if None not in (*contract, leg["quote_date"]):
            for period in (str(leg["quote_date"])[:7], "ALL"):
                contracts_by_group[leg["side"], leg["moneyness"], period].append(
                    contract
                )
    result_df = reports.approx_contract_counts(spark, data_dir)
    counts = collect_by_key(result_df, "side", "moneyness", "quote_month")
    assert set(counts) == set(contracts_by_group)
    for group, contracts in contracts_by_group.items():
        assert counts[group]["legs"] == len(contracts)
        assert counts[group]["contracts"] == pytest.approx(
            len(set(contracts)), rel=0.05, abs=2
        )


def test_distinct_count_above_sketch_size_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    legs_df = spark.range(200_000).selectExpr(
        *(
            "'call' AS side",
            "'ATM' AS moneyness",
            "'HOT' AS symbol",
            "double(id) AS strike",
        ),
        *("DATE '2021-01-04' AS quote_date", "DATE '2021-03-19' AS expire_date"),
    )
    estimate, estimate_with_duplicates = (
        estimate_contract_counts(df)
        .filter(F.col("quote_month") == "ALL")
        .first()
        .contracts
        for df in (legs_df.coalesce(1), legs_df.union(legs_df).repartition(7))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.03)
