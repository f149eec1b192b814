"""Aggregation of legs into buckets and slices.

Each slice row stores the totals of its three buckets as columns (`itm_legs`, `atm_legs`, ...). The
legs are therefore shuffled once, after partial aggregation, and the volume pivot, the label and the
backtest are all projections of that row that need no further joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.domain import (
    BUCKET_CODES,
    BUCKET_KEY,
    BUCKETS,
    POSITIONS,
    SLICE_KEY,
    TIE_BREAK_ORDER,
)
from strikewise.functions.options import bucket_column, explode_literals, strategy_name
from strikewise.operators.quotes import filter_dated

BUCKET_RATES = tuple(bucket_column(bucket, "rate") for bucket in BUCKETS)


def compute_bucket_stats(legs: DataFrame) -> DataFrame:
    """Compute the leg count, win rates and mean volume of each bucket that has labelled legs."""
    return (
        filter_dated(legs)
        .groupBy(*BUCKET_KEY)
        .agg(
            F.count("*").alias("legs"),
            F.avg("long_win").alias("long_win_rate"),
            F.avg("short_win").alias("short_win_rate"),
            F.avg("volume").alias("avg_volume"),
        )
    )


def slice_totals(
    legs: DataFrame, *measures: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate legs to one row per slice, with total and per-bucket leg counts and `measures`."""
    leg_counts = [F.count("*").alias("legs"), *_sum_per_bucket("1", "legs")]
    return filter_dated(legs).groupBy(*by, *SLICE_KEY).agg(*leg_counts, *measures)


def volume_measures() -> list[Column]:
    """Return the sums required by `mean_volumes`. They are additive across batches of legs."""
    return [
        F.sum("volume").alias("volume_sum"),
        F.sum("overall_volume").alias("overall_volume_sum"),
        *_sum_per_bucket("volume", "volume_sum"),
    ]


def outcome_measures(weight: str = "1") -> list[Column]:
    """Return the win counts for `win_rate` and `explode_by_strategy`, plus unsettled `open_legs`.

    `weight` can name a column of per-leg weights; a weight of -1 retracts an outcome.
    """
    return [
        *_sum_per_bucket(f"long_win * {weight}", "long_wins"),
        *_sum_per_bucket(f"short_win * {weight}", "short_wins"),
        F.expr(f"sum(if(settle_price IS NULL, {weight}, 0)) AS open_legs"),
    ]


def iv_share() -> Column:
    """Return the fraction of a slice's legs with high implied volatility."""
    return F.avg("iv_high").alias("iv_share")


def first_underlying_price() -> Column:
    """Return the first non-null underlying price in a slice, in vendor file order."""
    sort_key = F.when(F.col("underlying_last").isNotNull(), F.col("quote_id"))
    return F.min_by("underlying_last", sort_key).alias("underlying_last")


def _sum_per_bucket(value_expr: str, measure: str) -> list[Column]:
    return [
        F.expr(
            f"sum(if(bucket_code = {code}, {value_expr}, 0)) AS {bucket_column(bucket, measure)}"
        )
        for bucket, code in BUCKET_CODES.items()
    ]


def mean_volumes(slices: DataFrame) -> DataFrame:
    """Add the five volume features: two slice-level means and one mean per bucket.

    An empty bucket gets 0. A negative bucket mean is clamped to 0, unless that bucket is the
    slice's only non-empty one.
    """
    mean_exprs = [
        "volume_sum / legs AS avg_volume",
        "overall_volume_sum / legs AS avg_overall_volume",
    ]
    for bucket in map(str.lower, BUCKETS):
        mean = f"try_divide({bucket}_volume_sum, {bucket}_legs)"
        mean_exprs.append(
            f"if({bucket}_legs = legs, {mean}, greatest({mean}, 0)) AS {bucket}_volume"
        )
    return slices.selectExpr("*", *mean_exprs)


def win_rate(position: str) -> Column:
    """Return the fraction of a slice's legs won by `position`. Null outcomes count as non-wins."""
    wins_expr = " + ".join(
        bucket_column(bucket, f"{position}_wins") for bucket in BUCKETS
    )
    return F.expr(f"({wins_expr}) / legs")


def explode_by_strategy(slices: DataFrame) -> DataFrame:
    """Explode each slice into a long and a short strategy row, each with its win rates.

    `win_rate` covers the slice. `itm_rate`, `atm_rate` and `otm_rate` are null for empty buckets.
    """
    position = F.col("position")
    columns = {
        "strategy": strategy_name(position),
        "win_rate": F.when(position == "long", win_rate("long")).otherwise(
            win_rate("short")
        ),
    }
    for bucket in map(str.lower, BUCKETS):
        wins_expr = f"if(position = 'long', {bucket}_long_wins, {bucket}_short_wins)"
        columns[f"{bucket}_rate"] = F.expr(f"try_divide({wins_expr}, {bucket}_legs)")
    return (
        slices.withColumn("position", explode_literals(POSITIONS))
        .withColumns(columns)
        .drop("position")
    )


def label_best_bucket(slices: DataFrame) -> DataFrame:
    """Explode slices by strategy and add the training `label`: the bucket with the `best_rate`."""
    candidates = (
        F.when(
            F.col(bucket_column(bucket, "rate")) == F.col("best_rate"),
            BUCKET_CODES[bucket],
        )
        for bucket in TIE_BREAK_ORDER
    )
    return (
        explode_by_strategy(slices)
        .withColumn("best_rate", F.greatest(*BUCKET_RATES))
        .withColumn("label", F.coalesce(*candidates))
    )
