"""Type casting and cleaning of raw option quotes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.domain import DEFAULT_RULES, TradingRules
from strikewise.functions.parsing import (
    ISO_DATE,
    finite_or_null,
    parse_date,
    parse_number,
)

DATE_FIELDS = ("quote_date", "expire_date")
# Fields shared by a quote's call and put; these arrive as doubles.
SHARED_FIELDS = ("dte", "underlying_last", "strike")
# Side-specific fields; these arrive as strings.
SIDE_FIELDS = ("c_last", "c_iv", "c_volume", "p_last", "p_iv", "p_volume")
QUOTE_FIELDS = (*DATE_FIELDS, *SHARED_FIELDS, *SIDE_FIELDS)


def null_non_finite(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinity with null, the only missing-value marker used downstream."""
    return rows.withColumns({name: finite_or_null(F.col(name)) for name in columns})


def coerce_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles; malformed and overflowing values become null."""
    parsed = rows.withColumns({name: parse_number(F.col(name)) for name in columns})
    return null_non_finite(parsed, columns)


def parse_dates(
    rows: DataFrame, columns: Sequence[str], formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Parse strings using the first matching format; malformed or invalid dates become null."""
    return rows.withColumns(
        {
            name: F.coalesce(*(parse_date(F.col(name), fmt) for fmt in formats))
            for name in columns
        }
    )


def cast_chain_columns(chain: DataFrame) -> DataFrame:
    """Cast the raw chain's columns to their target types, keeping all rows."""
    return (
        chain.transform(parse_dates, DATE_FIELDS)
        .transform(coerce_numeric, SIDE_FIELDS)
        .transform(null_non_finite, SHARED_FIELDS)
    )


def has_min_dte(min_dte: float) -> Column:
    """Return a predicate for a finite `dte` of at least `min_dte` that allows Parquet pushdown."""
    return (F.col("dte") >= min_dte) & (F.col("dte") < math.inf)


def filter_min_dte(chain: DataFrame, min_dte: float) -> DataFrame:
    """Drop quotes whose `dte` is below `min_dte`, null or non-finite."""
    return chain.filter(has_min_dte(min_dte))


def add_overall_volume(quotes: DataFrame) -> DataFrame:
    """Add `overall_volume`, the sum of call and put volume, treating nulls as 0."""
    call_volume, put_volume = (
        F.coalesce(name, F.lit(0.0)) for name in ("c_volume", "p_volume")
    )
    return quotes.withColumn("overall_volume", call_volume + put_volume)


def clean_quotes(chain: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Build the typed quotes used by all downstream statistics, excluding short-dated quotes."""
    return add_overall_volume(cast_chain_columns(filter_min_dte(chain, rules.min_dte)))


def filter_dated(rows: DataFrame) -> DataFrame:
    """Keep quotes or legs with a non-null `quote_date`."""
    return rows.filter(F.col("quote_date").isNotNull())
