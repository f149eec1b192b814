"""Calculations and naming helpers for option legs, moneyness buckets and strategies."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from strikewise.domain import BUCKET_CODES, IV_TOLERANCE, PRICE_TOLERANCE


def map_values(key_col: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up `key_col` in `mapping`, returning null if no key matches."""
    (key, value), *remaining = mapping.items()
    case_expr = F.when(key_col == key, value)
    for key, value in remaining:
        case_expr = case_expr.when(key_col == key, value)
    return case_expr


def explode_literals(values: tuple) -> Column:
    """Explode a tuple of literals into one row per value."""
    return F.explode(F.lit(list(values)))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def by_side(call_value: Any, put_value: Any) -> Column:
    """Select the call or put value based on the row's `side`."""
    return F.when(F.col("side") == "call", call_value).otherwise(put_value)


def buyer_profit(settle_price: Column, strike: Column, premium: Column) -> Column:
    """Compute the buyer's profit on a leg at expiry, or null if any input price is null."""
    exercise_gain = by_side(settle_price - strike, strike - settle_price)
    # `greatest` ignores nulls, so it would count an unsettled leg as a win for the seller.
    return F.when(exercise_gain < 0, 0.0).otherwise(exercise_gain) - premium


def snap_to_zero(amount: Column) -> Column:
    """Replace a monetary amount with 0 if it is within floating-point tolerance of 0."""
    return F.when(F.abs(amount) < PRICE_TOLERANCE, 0.0).otherwise(amount)


def flag_above(value: Column, mean: Column) -> Column:
    """Flag values above the mean, with a tolerance because summation order affects rounding."""
    return flag(value - mean > IV_TOLERANCE)


def moneyness_code(
    strike: Column, spot: Column, lower: Column | float, upper: Column | float
) -> Column:
    """Return a leg's bucket code. Strikes on the band boundaries and null prices count as ATM."""
    itm, atm, otm = BUCKET_CODES.values()
    return (
        F.when(strike < spot * lower, by_side(itm, otm))
        .when(strike > spot * upper, by_side(otm, itm))
        .otherwise(atm)
    )


def encode_moneyness(moneyness: Column) -> Column:
    """Encode ITM, ATM and OTM as -1, 0 and 1."""
    return map_values(moneyness, BUCKET_CODES)


def decode_moneyness(code: Column) -> Column:
    """Decode -1, 0 and 1 to ITM, ATM and OTM."""
    return map_values(code, {code: bucket for bucket, code in BUCKET_CODES.items()})


def bucket_column(bucket: str, measure: str) -> str:
    """Return the slice column name for a bucket's measure, such as `itm_legs`."""
    return f"{bucket.lower()}_{measure}"


def get_bucket_measure(code: Column, measure: str) -> Column:
    """Select a slice's measure for the given bucket code."""
    columns = {
        code: F.col(bucket_column(bucket, measure))
        for bucket, code in BUCKET_CODES.items()
    }
    return map_values(code, columns)


def most_likely_bucket(p_itm: Column, p_atm: Column, p_otm: Column) -> Column:
    """Return the code of the bucket with the highest probability; ties go to the lowest code."""
    itm, atm, otm = BUCKET_CODES.values()
    return (
        F.when(p_itm >= F.greatest(p_atm, p_otm), itm)
        .when(p_atm >= p_otm, atm)
        .when(p_atm < p_otm, otm)
    )


def strategy_name(position: Column) -> Column:
    """Build the strategy name from a position (`long` or `short`) and the row's `side`."""
    return F.concat_ws("_", position, F.col("side"))


def split_name(quote_date: Column, last_train_date: date) -> Column:
    """Return `train` on or before `last_train_date`, `test` after it, and null for a null date."""
    return F.when(quote_date <= last_train_date, "train").when(
        quote_date > last_train_date, "test"
    )


def is_train() -> Column:
    """Check whether a row is in the training split."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Check whether a row is in the held-out test split."""
    return F.col("split") == "test"


def round_dte(dte: Column) -> Column:
    """Round days to expiry half up. The result stays a double so extreme tenors cannot overflow."""
    return F.round(dte)


def to_epoch_days(date_col: Column) -> Column:
    """Convert a date or timestamp to days since 1970, avoiding Python's date range limits."""
    return F.unix_date(date_col.cast("date"))


def expires_before(cutoff_date: Column) -> Column:
    """Check whether a slice expires, and so has a known outcome, before `cutoff_date`."""
    return round_dte(F.col("dte")) < F.datediff(cutoff_date, "quote_date")


def date_to_quarter_number(day: date) -> int:
    """Convert a date to its quarter number, counted from year 0."""
    return day.year * 4 + (day.month - 1) // 3


def quarter_number(date_col: Column) -> Column:
    """Compute the equivalent of `date_to_quarter_number` for a date or timestamp column."""
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def quarter_start(quarter: Column) -> Column:
    """Return the start date for a quarter number."""
    return F.make_date(
        F.shiftright(quarter, 2), F.pmod(quarter, F.lit(4)) * 3 + 1, F.lit(1)
    )


def format_month(date_col: Column) -> Column:
    """Format a date as YYYY-MM."""
    return F.substring(date_col.cast("string"), 1, 7)


def symbol_shard(num_shards: int) -> Column:
    """Hash `symbol` into a `shard` column so that scans can skip irrelevant shards."""
    return F.pmod(F.xxhash64("symbol"), F.lit(num_shards)).cast("int").alias("shard")
