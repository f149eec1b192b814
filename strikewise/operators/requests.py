"""Validate advice requests and match each to an available quote date and tenor.

Each match is an equi-join that attaches a small, sorted array of candidates to the request. This
avoids a cross join with the candidates and the skew of grouping requests by a popular date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikewise.domain import (
    DEFAULT_RULES,
    OUTLOOKS,
    SIDES,
    VOLATILITY_FLAGS,
    TradingRules,
)
from strikewise.functions.options import by_side, explode_literals
from strikewise.functions.parsing import is_finite
from strikewise.functions.search import nearest
from strikewise.runtime import Lookup, join_lookup

SYMBOL_DAY_KEY = ("symbol", "quote_date")


def is_ok() -> Column:
    """Return a predicate for requests whose `status` is still `ok`."""
    return F.col("status") == "ok"


def validate_requests(
    requests: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate retried requests and add `status`, with the first invalid field as `reason`."""
    horizon = F.col("horizon_days")
    date_bounds = (rules.first_request_date, rules.last_request_date)
    checks = {
        "symbol": F.col("symbol").isNotNull(),
        "request_date": F.col("request_date").between(*date_bounds),
        "outlook": F.col("outlook").isin(*OUTLOOKS),
        "volatility": F.col("volatility").isin(*VOLATILITY_FLAGS),
        "horizon_days": is_finite(horizon) & (horizon != 0),
    }
    failures = (
        F.when(~is_valid.eqNullSafe(True), field) for field, is_valid in checks.items()
    )
    return (
        requests.distinct()
        .withColumn("reason", F.coalesce(*failures))
        .withColumn(
            "status", F.when(F.col("reason").isNull(), "ok").otherwise("invalid")
        )
    )


def build_quote_calendar(slices: DataFrame) -> DataFrame:
    """Return the days on which each underlying has traded calls, with slice counts per side."""
    side_counts = (
        F.count_if(F.col("side") == side).alias(f"{side}_slices") for side in SIDES
    )
    return (
        slices.groupBy(*SYMBOL_DAY_KEY)
        .agg(*side_counts)
        .filter(F.col("call_slices") > 0)
    )


def build_next_quote_date_lookup(
    calendar: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> Lookup:
    """Build a lookup of the first quote date on or after each day, keyed by underlying and month.

    Each array has one entry per day, from the first of the month to the last day with a match, so
    requests can index into it directly instead of searching.
    """
    quote_date = F.col("quote_date")
    lookup_start = rules.first_request_date.replace(day=1)
    previous_date = F.lag(quote_date).over(
        Window.partitionBy("symbol").orderBy(quote_date)
    )
    date_ranges = calendar.select(
        *SYMBOL_DAY_KEY,
        F.greatest(F.date_add(previous_date, 1), F.lit(lookup_start)).alias(
            "first_day"
        ),
        F.least(quote_date, F.lit(rules.last_request_date)).alias("last_day"),
    ).filter(quote_date.isNotNull() & (F.col("first_day") <= F.col("last_day")))
    months = F.sequence(_month_number("first_day"), _month_number("last_day"))
    by_month = date_ranges.withColumn("month_no", F.explode(months)).groupBy(
        "symbol", "month_no"
    )
    month_start = F.add_months(
        F.trunc("first_day", "MM"), F.col("month_no") - _month_number("first_day")
    )
    day_count = (
        F.datediff(
            F.least("last_day", F.last_day(month_start)),
            F.greatest("first_day", month_start),
        )
        + 1
    )
    next_quote_dates = F.sort_array(
        F.flatten(F.collect_list(F.array_repeat(quote_date, day_count)))
    ).alias("upcoming")
    return Lookup(by_month.agg(next_quote_dates), ["symbol", "month_no"])


def _month_number(date_column: str) -> Column:
    return F.year(date_column) * 12 + F.month(date_column)


def add_next_quote_date(
    validated_requests: DataFrame, date_lookup: Lookup
) -> DataFrame:
    """Add the first `quote_date` on or after each valid request's date, with no lookahead limit."""
    next_quote_date = F.get("upcoming", F.dayofmonth("request_date") - 1)
    is_unmatched = is_ok() & F.col("quote_date").isNull()
    return (
        date_lookup.join_to(
            validated_requests.withColumn("month_no", _month_number("request_date"))
        )
        .withColumn("quote_date", F.when(is_ok(), next_quote_date))
        .withColumn(
            "status", F.when(is_unmatched, "no_quote_date").otherwise(F.col("status"))
        )
        .drop("month_no", "upcoming")
    )


def collect_daily_tenors(
    slices: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Collect sorted `call_tenors` and `put_tenors` arrays per underlying and day.

    Each element holds a slice's `dte` and `extra_columns`. An array has one element per expiry
    listed that day, regardless of the number of quotes.
    """

    def collect_tenors(side: str) -> Column:
        tenor = F.when(F.col("side") == side, F.struct("dte", *extra_columns))
        return F.sort_array(F.collect_list(tenor)).alias(f"{side}_tenors")

    return slices.groupBy(*SYMBOL_DAY_KEY).agg(*map(collect_tenors, SIDES))


def match_nearest_tenors(rows: DataFrame) -> DataFrame:
    """Replace the tenor arrays with `call_match` and `put_match`, the nearest to `horizon_days`.

    Ties go to the shorter tenor. A side without slices on that day has a null match.
    """
    horizon = F.col("horizon_days")
    matches = {
        f"{side}_match": nearest(F.col(f"{side}_tenors"), "dte", horizon)
        for side in SIDES
    }
    return rows.withColumns(matches).drop("call_tenors", "put_tenors")


def match_nearest_dte(dated_requests: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the nearest `dte` and its `distance` from the horizon for each request and side.

    Sides with no slices on the request's quote date are dropped.
    """
    matched = match_nearest_tenors(
        join_lookup(dated_requests, collect_daily_tenors(slices), SYMBOL_DAY_KEY)
    )
    return (
        matched.withColumn("side", explode_literals(SIDES))
        .withColumn("dte", by_side(F.col("call_match.dte"), F.col("put_match.dte")))
        .filter(F.col("dte").isNotNull())
        .withColumn("distance", F.abs(F.col("dte") - F.col("horizon_days")))
        .drop("call_match", "put_match")
    )
