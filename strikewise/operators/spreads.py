"""Outcomes of bull spreads: buying one call and selling another from a higher bucket."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.domain import BUCKET_CODES, BUCKETS, PRICE_TOLERANCE
from strikewise.functions.options import explode_literals
from strikewise.operators.ordered import add_running_totals_by_range
from strikewise.operators.quotes import filter_dated

CALL_SLICE_KEY = ("symbol", "quote_date", "dte")


def count_bull_spread_outcomes(legs: DataFrame) -> DataFrame:
    """Count wins and losses over all possible spreads, per call slice and bucket pair.

    A spread wins if the bought leg's `pnl` exceeds the sold leg's by more than `PRICE_TOLERANCE`.
    Pairs are counted without a self-join: each distinct `pnl` gets a probe row at `pnl` minus the
    tolerance, and running totals in `pnl` order give the number of legs per bucket below the probe.
    """
    calls = filter_dated(legs).filter(F.col("side") == "call")
    pnl_counts = calls.groupBy(*CALL_SLICE_KEY, "pnl").agg(
        *(
            F.count_if(F.col("bucket_code") == code).alias(b)
            for b, code in BUCKET_CODES.items()
        )
    )
    is_probe = F.col("is_probe")
    # Probe rows sort before legs at the same level. Null outcomes sort first and are not counted.
    events = pnl_counts.withColumn(
        "is_probe", explode_literals((True, False))
    ).withColumns(
        {
            "level": F.col("pnl") - F.when(is_probe, PRICE_TOLERANCE).otherwise(0.0),
            "is_counted": ~is_probe & F.col("pnl").isNotNull(),
        }
    )
    leg_counts = {
        bucket: F.when(F.col("is_counted"), F.col(bucket)) for bucket in BUCKETS
    }
    running_totals = add_running_totals_by_range(
        events, CALL_SLICE_KEY, ["level", "is_counted"], leg_counts
    )

    def count_winning_pairs(bucket: str, other_bucket: str) -> Column:
        return F.sum(F.col(bucket) * F.col(f"{other_bucket}_before"))

    bucket_pairs = (
        F.struct(
            F.lit(buy_bucket).alias("buy_moneyness"),
            F.lit(sell_bucket).alias("sell_moneyness"),
            (F.sum(buy_bucket) * F.sum(sell_bucket)).alias("spreads"),
            count_winning_pairs(buy_bucket, sell_bucket).alias("wins"),
            count_winning_pairs(sell_bucket, buy_bucket).alias("losses"),
        )
        for buy_bucket, sell_bucket in combinations(BUCKETS, 2)
    )
    return (
        running_totals.filter(is_probe)
        .groupBy(*CALL_SLICE_KEY)
        .agg(F.array(*bucket_pairs).alias("bucket_pairs"))
        .select(*CALL_SLICE_KEY, F.inline("bucket_pairs"))
        .filter(F.col("spreads") > 0)
        .withColumn("win_rate", F.col("wins") / F.col("spreads"))
    )
