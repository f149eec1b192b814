"""Backtest metrics: prediction accuracy and probability of profit against a random baseline.

These functions take examples with a `prediction` column, which is null for unscored rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikewise.domain import BUCKET_CODES, EXAMPLE_KEY, PROBABILITIES, STRATEGIES
from strikewise.functions.options import (
    get_bucket_measure,
    decode_moneyness,
    explode_literals,
    is_test,
    is_train,
    format_month,
    round_dte,
)

# Exclusive upper bounds of the near and middle tenors, in days.
NEAR_BELOW, MIDDLE_BELOW = 90, 180


def predicted_bucket_win_rate() -> Column:
    """Return the realised win rate of the predicted bucket, or null if it has no traded legs."""
    return get_bucket_measure(F.col("prediction"), "rate")


def accuracy(condition: Column) -> Column:
    """Return the fraction of correct predictions among scored rows matching `condition`."""
    return F.avg(
        F.when(condition, F.col("prediction") == F.col("label")).cast("double")
    )


def random_profit_rate() -> list[Column]:
    """Compute the baseline `p_random`: the mean win rate over all `test_slices`, scored or not."""
    rate = F.when(is_test(), F.col("win_rate"))
    return [F.count(rate).alias("test_slices"), F.avg(rate).alias("p_random")]


def model_profit_rate() -> list[Column]:
    """Compute `p_model`, averaged over `chosen_slices`: test slices whose predicted bucket traded."""
    rate = F.when(is_test(), predicted_bucket_win_rate())
    return [F.count(rate).alias("chosen_slices"), F.avg(rate).alias("p_model")]


def backtest(
    scored_df: DataFrame, *extra_aggs: Column, by: Sequence[str] = ("strategy",)
) -> DataFrame:
    """Compute each split's scored row count and accuracy, both profit rates and `extra_aggs` per group."""
    has_prediction = F.col("prediction").isNotNull()
    return scored_df.groupBy(*by).agg(
        F.count_if(is_train() & has_prediction).alias("train_rows"),
        F.count_if(is_test() & has_prediction).alias("test_rows"),
        accuracy(is_train()).alias("train_accuracy"),
        accuracy(is_test()).alias("test_accuracy"),
        *random_profit_rate(),
        *model_profit_rate(),
        *extra_aggs,
    )


def fill_missing_strategies(results: DataFrame) -> DataFrame:
    """Ensure all four strategies have a row, filling missing ones with zero counts and null rates."""
    strategies = results.sparkSession.range(1, numPartitions=1).select(
        explode_literals(STRATEGIES).alias("strategy")
    )
    count_cols = [name for name, dtype in results.dtypes if dtype == "bigint"]
    return strategies.join(results, "strategy", "left").fillna(0, subset=count_cols)


def get_predicted_buckets(scored_df: DataFrame) -> DataFrame:
    """Return each test slice's predicted bucket, leg count and win rate, skipping empty buckets."""
    prediction = F.col("prediction")
    return scored_df.filter(is_test() & predicted_bucket_win_rate().isNotNull()).select(
        *EXAMPLE_KEY,
        decode_moneyness(prediction).alias("moneyness"),
        get_bucket_measure(prediction, "legs").alias("legs"),
        predicted_bucket_win_rate().alias("win_rate"),
    )


def backtest_settled_only(scored_df: DataFrame) -> DataFrame:
    """Backtest fully settled slices, counting excluded test slices as `unsettled_slices`."""
    is_unsettled = F.col("open_legs") > 0
    # A null split excludes the slice from all backtest metrics.
    masked_df = scored_df.withColumns(
        {
            "left_out": is_unsettled & is_test(),
            "split": F.when(~is_unsettled, F.col("split")),
        }
    )
    return backtest(masked_df, F.count_if("left_out").alias("unsettled_slices"))


def backtest_breakdown(scored_df: DataFrame) -> DataFrame:
    """Backtest the test split per `segment` of each `dimension`: symbol, month and tenor."""
    dte = F.col("dte")
    segments = {
        "symbol": F.col("symbol"),
        "month": format_month(F.col("quote_date")),
        "tenor": F.when(dte < NEAR_BELOW, "near")
        .when(dte < MIDDLE_BELOW, "middle")
        .otherwise("far"),
    }
    segment_map = F.map_from_arrays(F.lit(list(segments)), F.array(*segments.values()))
    test_df = scored_df.filter(is_test()).select(
        "*", F.explode(segment_map).alias("dimension", "segment")
    )
    return backtest(test_df, by=("strategy", "dimension", "segment"))


def backtest_by_confidence(scored_df: DataFrame) -> DataFrame:
    """Backtest the test split per `confidence`: the predicted class probability in bins of 0.1."""
    # Round first so that floating-point error from summation order cannot change the bin.
    tenths = F.round(F.greatest(*PROBABILITIES) * 10, 8)
    test_df = scored_df.filter(is_test() & F.isnotnull("prediction"))
    binned_df = test_df.withColumn("confidence", F.floor(tenths) / 10)
    return backtest(binned_df, by=("strategy", "confidence"))


def compute_fixed_bucket_baselines(scored_df: DataFrame) -> DataFrame:
    """Compare always trading one bucket (`p_fixed`) with `p_model`, per strategy and bucket.

    Both are averaged over the same test `slices`: those where both the fixed and the predicted
    bucket traded. `same_picks` counts those where the model predicted the fixed bucket.
    """
    code = F.col("code")
    fixed_rate = get_bucket_measure(code, "rate")
    return (
        scored_df.filter(is_test() & predicted_bucket_win_rate().isNotNull())
        .withColumn("code", explode_literals(tuple(BUCKET_CODES.values())))
        .filter(fixed_rate.isNotNull())
        .groupBy("strategy", decode_moneyness(code).alias("moneyness"))
        .agg(
            F.count("*").alias("slices"),
            F.count_if(code == F.col("prediction")).alias("same_picks"),
            F.avg(fixed_rate).alias("p_fixed"),
            F.avg(predicted_bucket_win_rate()).alias("p_model"),
        )
    )


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Compute the full 3x3 confusion matrix per strategy and split, with recall and precision."""
    codes = BUCKET_CODES.values()
    cells = (
        F.expr(
            f"struct({label} AS label, {prediction} AS prediction,"
            f" count_if(label = {label} AND prediction = {prediction}) AS slices)"
        )
        for label in codes
        for prediction in codes
    )

    def normalise_by(column: str) -> Column:
        window = Window.partitionBy("strategy", "split", column)
        return F.try_divide("slices", F.sum("slices").over(window))

    return (
        scored_df.groupBy("strategy", "split")
        .agg(F.count("prediction").alias("scored"), F.array(*cells).alias("cells"))
        .filter(F.col("scored") > 0)
        .select("strategy", "split", F.inline("cells"))
        .withColumn("share_of_label", normalise_by("label"))
        .withColumn("share_of_prediction", normalise_by("prediction"))
    )


def roll_positions(scored_df: DataFrame) -> DataFrame:
    """Simulate opening the day's shortest tenor, holding it to expiry, then rolling into the next.

    Each entry depends on the previous one, so dates are folded in order per strategy and underlying.
    Rows are first reduced to one candidate per date, so the number of dates bounds the array size.
    """
    group_key = ("strategy", "symbol")
    candidate = F.struct(
        "quote_date", "dte", "prediction", predicted_bucket_win_rate().alias("win_rate")
    )
    scored_dte = F.when(F.col("prediction").isNotNull(), F.col("dte"))
    candidates = (
        scored_df.groupBy(*group_key, "quote_date")
        .agg(F.min_by(candidate, scored_dte).alias("offer"))
        .groupBy(*group_key)
        .agg(F.sort_array(F.collect_list("offer")).alias("offers"))
    )

    def roll_if_expired(acc: Column, next_candidate: Column) -> Column:
        last_position = F.element_at(acc, -1)
        elapsed_days = F.datediff(
            next_candidate["quote_date"], last_position["quote_date"]
        )
        is_expired = elapsed_days >= round_dte(last_position["dte"])
        return F.when(is_expired, F.concat(acc, F.array(next_candidate))).otherwise(acc)

    first = F.slice("offers", 1, 1)
    rest = F.slice("offers", 2, F.size("offers"))
    positions = F.posexplode(F.aggregate(rest, first, roll_if_expired)).alias(
        "index", "position"
    )
    running_window = Window.partitionBy(*group_key).orderBy("step")
    return (
        candidates.select(*group_key, positions)
        .select(*group_key, (F.col("index") + 1).alias("step"), "position.*")
        .withColumn("running_win_rate", F.avg("win_rate").over(running_window))
    )
