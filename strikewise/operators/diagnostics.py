"""Training data diagnostics: label balance, leakage, drift, ATM band sensitivity and payoffs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikewise.domain import (
    BUCKET_CODES,
    DEFAULT_RULES,
    FEATURES,
    SLICE_KEY,
    AtmBand,
    TradingRules,
)
from strikewise.functions.options import (
    get_bucket_measure,
    map_values,
    decode_moneyness,
    explode_literals,
    flag_above,
    is_test,
    is_train,
    moneyness_code,
    strategy_name,
)
from strikewise.operators.history import time_split
from strikewise.operators.legs import filter_traded
from strikewise.operators.slices import (
    BUCKET_RATES,
    label_best_bucket,
    outcome_measures,
    slice_totals,
)
from strikewise.operators.volatility import IV_KEY
from strikewise.runtime import join_lookup, materialize

QUOTES_PER_SWEEP_TASK = 250_000
# At-the-money bands, keyed by half-width as a percentage of the underlying price.
SWEPT_BANDS = {
    2: AtmBand(0.98, 1.02),
    4: AtmBand(0.96, 1.04),
    6: AtmBand(0.94, 1.06),
    8: AtmBand(0.92, 1.08),
    10: AtmBand(0.90, 1.10),
}


def label_balance(labelled_slices: DataFrame) -> DataFrame:
    """Compute label shares per strategy and split, with tied, unopposed and winless counts."""
    best_rate = F.col("best_rate")
    bucket_count = sum(F.col(rate).isNotNull().cast("int") for rate in BUCKET_RATES)
    best_bucket_count = sum(
        F.col(rate).eqNullSafe(best_rate).cast("int") for rate in BUCKET_RATES
    )
    split_total = F.sum("slices").over(Window.partitionBy("strategy", "split"))
    return (
        labelled_slices.groupBy("strategy", "split", "label")
        .agg(
            F.count("*").alias("slices"),
            F.count_if(best_bucket_count > 1).alias("tied"),
            F.count_if(bucket_count == 1).alias("unopposed"),
            F.count_if(best_rate == 0).alias("winless"),
        )
        .withColumn("share", F.col("slices") / split_total)
        .select(
            "strategy",
            "split",
            "label",
            "slices",
            "share",
            "tied",
            "unopposed",
            "winless",
        )
    )


def measure_split_leakage(
    all_legs: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Measure leakage from the test period into the training legs, per underlying and side.

    `leaking_slices` counts slices with a leg that expires after the split. `flipped_legs` counts
    legs whose IV flag changes when test quotes are included in the mean.
    """
    legs = time_split(all_legs, rules)
    iv = F.col("iv")
    iv_means = legs.groupBy(*IV_KEY).agg(
        F.avg(iv).alias("mean_iv"), F.avg(F.when(is_train(), iv)).alias("train_mean_iv")
    )
    mean_iv_aggs = [F.max(name).alias(name) for name in ("mean_iv", "train_mean_iv")]
    is_flipped = flag_above(iv, F.col("mean_iv")) != flag_above(
        iv, F.col("train_mean_iv")
    )
    slices = (
        join_lookup(filter_traded(legs).filter(is_train()), iv_means, IV_KEY)
        .groupBy(*IV_KEY, "quote_date", "dte")
        .agg(
            F.count("*").alias("legs"),
            F.max("expire_date").alias("last_expiry"),
            F.count_if(is_flipped).alias("flipped_legs"),
            *mean_iv_aggs,
        )
    )
    return slices.groupBy(*IV_KEY).agg(
        F.sum("legs").alias("train_legs"),
        F.count("*").alias("train_slices"),
        F.count_if(F.col("last_expiry") > rules.last_train_date).alias(
            "leaking_slices"
        ),
        *mean_iv_aggs,
        F.sum("flipped_legs").alias("flipped_legs"),
    )


def feature_drift(slices: DataFrame) -> DataFrame:
    """Compare train and test per side and feature, counting test values outside the train range."""
    group_key = ["side", "feature"]
    value = F.col("value")
    feature_values = materialize(slices.select("side", "split", *FEATURES)).unpivot(
        ["side", "split"], list(FEATURES), "feature", "value"
    )
    train_value = F.when(is_train(), value)
    test_value = F.when(is_test(), value)
    train_ranges = feature_values.groupBy(group_key).agg(
        F.min(train_value).alias("low"), F.max(train_value).alias("high")
    )
    # Safe to broadcast: `train_ranges` has one row per side and feature, 32 at most.
    return (
        feature_values.join(F.broadcast(train_ranges), group_key)
        .groupBy(group_key)
        .agg(
            F.count(train_value).alias("train_values"),
            F.count(test_value).alias("test_values"),
            F.count_if(value.isNull()).alias("missing"),
            F.avg(train_value).alias("train_mean"),
            F.avg(test_value).alias("test_mean"),
            F.min(train_value).alias("train_min"),
            F.max(train_value).alias("train_max"),
            F.count_if(~test_value.between(F.col("low"), F.col("high"))).alias(
                "test_outside"
            ),
        )
    )


def repartition_for_sweep(legs: DataFrame, quote_count: int) -> DataFrame:
    """Repartition legs by slice key, scaling the number of partitions with `quote_count`.

    A sweep aggregates by slice and band, producing nearly as many groups as there are legs. This
    bounds the aggregation state per task and avoids a separate shuffle for the aggregation.
    """
    default_parallelism = legs.sparkSession.sparkContext.defaultParallelism
    return legs.repartition(
        max(default_parallelism, quote_count // QUOTES_PER_SWEEP_TASK + 1), *SLICE_KEY
    )


def moneyness_band_sweep(
    legs: DataFrame, bands: Mapping[int, AtmBand] = SWEPT_BANDS
) -> DataFrame:
    """Compute bucket sizes, win rates and label counts for each ATM band in a single scan."""
    lower = map_values(
        F.col("band_pct"), {pct: band.lower for pct, band in bands.items()}
    )
    upper = map_values(
        F.col("band_pct"), {pct: band.upper for pct, band in bands.items()}
    )
    banded_legs = legs.withColumn(
        "band_pct", explode_literals(tuple(bands))
    ).withColumn(
        "bucket_code",
        moneyness_code(F.col("strike"), F.col("underlying_last"), lower, upper),
    )
    bucket_code = F.col("bucket_code")
    win_rate = get_bucket_measure(bucket_code, "rate")
    return (
        label_best_bucket(
            slice_totals(banded_legs, *outcome_measures(), by=["band_pct"])
        )
        .withColumn("bucket_code", explode_literals(tuple(BUCKET_CODES.values())))
        .groupBy(
            "band_pct", "strategy", decode_moneyness(bucket_code).alias("moneyness")
        )
        .agg(
            F.count(win_rate).alias("buckets"),
            F.sum(get_bucket_measure(bucket_code, "legs")).alias("legs"),
            F.avg(win_rate).alias("mean_win_rate"),
            F.count_if(F.col("label") == bucket_code).alias("best_slices"),
        )
        .filter(F.col("buckets") > 0)
    )


def summarize_payoffs(legs: DataFrame) -> DataFrame:
    """Summarize win rates and payoffs by strategy, bucket and volatility, with `ALL` subtotals.

    The legs are aggregated once, for the long position. The subtotals and the short position's
    metrics are derived from those twelve rows.
    """
    pnl = F.col("pnl")
    volatility_level = (
        F.when(F.col("iv_high") == 1, "High").otherwise("Low").alias("volatility")
    )
    long_stats = legs.groupBy("side", "moneyness", volatility_level).agg(
        F.count("*").alias("legs"),
        F.count(pnl).alias("known"),
        F.count_if(pnl > 0).alias("gains"),
        F.count_if(pnl < 0).alias("losses"),
        F.sum(pnl).alias("total"),
        F.min(pnl).alias("low"),
        F.max(pnl).alias("high"),
    )
    stats_by_position = F.expr(
        "stack(2, 'long', gains, total, low, high, 'short', losses, 0 - total, 0 - high, 0 - low)"
    ).alias("position", "wins", "payoff", "worst", "best")
    strategy, moneyness, volatility = (
        F.col(name) for name in ("strategy", "moneyness", "volatility")
    )
    grouping_sets = [
        [strategy, moneyness, volatility],
        [strategy, moneyness],
        [strategy, volatility],
        [strategy],
    ]
    return (
        long_stats.select("*", stats_by_position)
        .withColumn("strategy", strategy_name(F.col("position")))
        .groupingSets(grouping_sets, strategy, moneyness, volatility)
        .agg(
            F.sum("legs").alias("legs"),
            F.sum("known").alias("known"),
            (F.sum("wins") / F.sum("legs")).alias("win_rate"),
            F.try_divide(F.sum("payoff"), F.sum("known")).alias("mean_payoff"),
            F.min("worst").alias("worst_payoff"),
            F.max("best").alias("best_payoff"),
        )
        .fillna("ALL", subset=["moneyness", "volatility"])
    )
