"""Single-scan approximate aggregations that shuffle only mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.domain import CONTRACT_KEY, POSITIONS
from strikewise.functions.options import explode_literals, format_month, strategy_name
from strikewise.operators.volatility import IV_KEY

IV_PERCENTILES = (5, 25, 50, 75, 95)
PAYOFF_PERCENTILES = (1, 5, 50, 95, 99)
# The relative rank error of an approximate quantile is at most 1 / accuracy.
IV_ACCURACY = 1_000
PAYOFF_ACCURACY = 5_000
# Distinct counts are exact up to 2 ** 14 and have a standard error of 0.8% above that.
DISTINCT_SKETCH_BITS = 14


def _approx_percentile_map(
    column: str, percentiles: Sequence[int], accuracy: int
) -> Column:
    """Return an aggregate expression that maps each percentile to its estimate."""
    estimates = F.percentile_approx(
        column, [pct / 100 for pct in percentiles], accuracy
    )
    return F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates")


def estimate_iv_quantiles(
    legs: DataFrame, percentiles: Sequence[int] = IV_PERCENTILES
) -> DataFrame:
    """Estimate implied volatility percentiles per underlying and side, with non-null count `n`."""
    return (
        legs.groupBy(*IV_KEY)
        .agg(
            F.count("iv").alias("n"),
            _approx_percentile_map("iv", percentiles, IV_ACCURACY),
        )
        .select(*IV_KEY, "n", F.explode("estimates").alias("pct", "iv"))
        .select(*IV_KEY, "pct", "n", "iv")
    )


def estimate_payoff_quantiles(
    legs: DataFrame, percentiles: Sequence[int] = PAYOFF_PERCENTILES
) -> DataFrame:
    """Estimate `payoff` percentiles per strategy and bucket from `n` non-null outcomes.

    The short payoff is the negated long payoff, so one sketch covers both: short percentile p is
    the negation of long percentile 100 - p.
    """
    symmetric_percentiles = sorted({*percentiles, *(100 - pct for pct in percentiles)})
    estimates = F.col("estimates")
    pct = F.col("pct")
    position = F.col("position")
    payoff = F.when(position == "long", estimates[pct]).otherwise(
        0 - estimates[100 - pct]
    )
    return (
        legs.groupBy("side", "moneyness")
        .agg(
            F.count("pnl").alias("n"),
            _approx_percentile_map("pnl", symmetric_percentiles, PAYOFF_ACCURACY),
        )
        .filter(F.col("n") > 0)
        .withColumn("position", explode_literals(POSITIONS))
        .withColumn("pct", explode_literals(tuple(percentiles)))
        .withColumns({"strategy": strategy_name(position), "payoff": payoff})
        .select("strategy", "moneyness", "pct", "n", "payoff")
    )


def estimate_contract_counts(legs: DataFrame) -> DataFrame:
    """Count legs and estimate distinct `contracts` by side, bucket and month, with `ALL` totals."""
    bucket_key = ("side", "moneyness")
    monthly_sketches = (
        legs.dropna(subset=["quote_date", *CONTRACT_KEY])
        .groupBy(*bucket_key, F.trunc("quote_date", "month").alias("month"))
        .agg(
            F.count("*").alias("legs"),
            F.theta_sketch_agg(F.xxhash64(*CONTRACT_KEY), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    merged_sketch = F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    periods = F.array(format_month(F.col("month")), F.lit("ALL"))
    return (
        monthly_sketches.withColumn("quote_month", F.explode(periods))
        .groupBy(*bucket_key, "quote_month")
        .agg(
            F.sum("legs").alias("legs"),
            F.theta_sketch_estimate(merged_sketch).alias("contracts"),
        )
    )
