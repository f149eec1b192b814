"""Compare operators that split large groups across partitions with naive implementations."""

import random
import statistics
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strikewise.domain import BUCKET_CODES
from strikewise.operators.ordered import add_running_totals_by_range
from strikewise.operators.spreads import count_bull_spread_outcomes
from strikewise.operators.volatility import compute_median_iv
from tests.support import (
    collect_by_key,
    create_df,
    session_settings,
    get_values,
)


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Disable AQE partition coalescing so that groups span multiple range partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("hhhabc"), rng.random(), rng.choice((1, 5, None)))
        for _ in range(400)
    ]
    df = create_df(spark, rows, "key string, value double, amount int")
    totals = add_running_totals_by_range(
        df, ["key"], ["value"], {"sum": F.col("amount")}
    ).collect()
    assert len(totals) == len(rows)
    for row in totals:
        group = [(value, amount or 0) for key, value, amount in rows if key == row.key]
        assert row.sum_before == sum(
            amount for value, amount in group if value < row.value
        )
        assert row.sum_total == sum(amount for _, amount in group)


def test_medians_are_exact_for_odd_and_even_counts_and_duplicates(spark):
    rng = random.Random(3)
    groups = {
        "one": [0.3],
        "two": [0.25, 0.5],
        "same": [0.2] * 50,
        "halves": [0.25] * 40 + [0.75] * 40,
        "hot": [rng.randrange(300) / 64 for _ in range(1001)],
    }
    rows = [
        (symbol, "call", iv)
        for symbol, values in groups.items()
        for iv in [*values, None]
    ]
    legs_df = create_df(
        spark, [*rows, ("none", "call", None)], "symbol string, side string, iv double"
    )
    medians = dict(compute_median_iv(legs_df).drop("side").collect())
    assert medians == {
        symbol: statistics.median(values) for symbol, values in groups.items()
    }


def test_spread_counts_match_naive_cross_join(spark):
    rng = random.Random(4)

    def sample_pnl():
        near_tie_offsets = (0, 0, 4e-8, 3e-7)
        return rng.choice(
            (None, 1e12, *[rng.randrange(-20, 20) + rng.choice(near_tie_offsets)] * 8)
        )

    pnls = {
        name: [sample_pnl() for _ in range(rng.randrange(90, 120))]
        for name in BUCKET_CODES
    }
    hot_slice = ("HOT", "call", date(2021, 1, 4), 30.0)
    legs_df = create_df(
        spark,
        [
            (*hot_slice, code, pnl)
            for name, code in BUCKET_CODES.items()
            for pnl in pnls[name]
        ],
        "symbol string, side string, quote_date date, dte double, bucket_code int, pnl double",
    )
    outcomes = collect_by_key(
        count_bull_spread_outcomes(legs_df), "buy_moneyness", "sell_moneyness"
    )
    for buy_bucket, sell_bucket in combinations(pnls, 2):
        pairs = [(b, s) for b in pnls[buy_bucket] for s in pnls[sell_bucket]]
        net_pnls = [b - s for b, s in pairs if b is not None and s is not None]
        expected = (
            len(pairs),
            sum(pnl > 1e-7 for pnl in net_pnls),
            sum(pnl < -1e-7 for pnl in net_pnls),
        )
        assert (
            get_values(outcomes[buy_bucket, sell_bucket], "spreads", "wins", "losses")
            == expected
        )
