"""Thresholds that separate high from low implied volatility, per underlying and side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.domain import SIDES
from strikewise.functions.options import by_side, explode_literals, flag, flag_above
from strikewise.operators.ordered import add_running_totals_by_range
from strikewise.runtime import Lookup, join_lookup

IV_KEY = ("symbol", "side")


def mean_iv(legs: DataFrame) -> Lookup:
    """Compute `mean_iv` per underlying and side. Pass all legs, including untraded ones."""
    return Lookup(legs.groupBy(*IV_KEY).agg(F.avg("iv").alias("mean_iv")), IV_KEY)


def compute_mean_iv_from_daily_totals(daily_totals: DataFrame) -> Lookup:
    """Compute `mean_iv` per underlying and side from the rows of `market.compute_daily_totals`."""
    mean_exprs = (
        F.try_divide(F.sum(f"{iv}_sum"), F.sum(f"{iv}_count"))
        for iv in ("c_iv", "p_iv")
    )
    grouped = daily_totals.withColumn("side", explode_literals(SIDES)).groupBy(*IV_KEY)
    return Lookup(grouped.agg(by_side(*mean_exprs).alias("mean_iv")), IV_KEY)


def flag_high_iv(legs: DataFrame, mean_lookup: Lookup) -> DataFrame:
    """Add `mean_iv` and `iv_high`: 1 if a leg's IV is above the mean, 0 if not or if it is null."""
    return mean_lookup.join_to(legs).withColumn(
        "iv_high", flag_above(F.col("iv"), F.col("mean_iv"))
    )


def compute_median_iv(legs: DataFrame) -> DataFrame:
    """Compute the exact `median_iv` per underlying and side, without one task per whole group."""
    iv_counts = legs.filter(F.col("iv").isNotNull()).groupBy(*IV_KEY, "iv").count()
    ranked = add_running_totals_by_range(
        iv_counts, IV_KEY, ["iv"], {"legs": F.col("count")}
    )
    legs_before = F.col("legs_before")
    legs_total = F.col("legs_total")
    # Keep the middle value, or the two middle values if the midpoint falls exactly between them.
    median_rows = ranked.filter(
        legs_total.between(2 * legs_before, 2 * (legs_before + F.col("count")))
    )
    return median_rows.groupBy(*IV_KEY).agg(
        _midpoint(F.min("iv"), F.max("iv")).alias("median_iv")
    )


def _midpoint(low: Column, high: Column) -> Column:
    return F.when(low == high, low).otherwise(low / 2 + high / 2)


def flag_iv_above_median(legs: DataFrame) -> DataFrame:
    """Add `median_iv` and `iv_high`: 1 if a leg's IV is strictly above the median, else 0."""
    with_median = join_lookup(legs, compute_median_iv(legs), IV_KEY)
    return with_median.withColumn("iv_high", flag(F.col("iv") > F.col("median_iv")))
