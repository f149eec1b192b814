"""Tests for rolling requests forward to the next quote date."""

from datetime import date, timedelta

from strikewise.domain import TradingRules
from strikewise.operators.requests import (
    add_next_quote_date,
    build_next_quote_date_lookup,
)
from tests.support import create_df


def test_resolves_next_quote_date_without_array_scan(spark):
    rules = TradingRules(
        first_request_date=date(2020, 1, 10), last_request_date=date(2020, 7, 28)
    )
    days = [date(2020, *day) for day in ((1, 3), (1, 31), (2, 1), (2, 29), (6, 15))]
    quote_dates = {"A": [date(2019, 12, 30), *days], "B": [date(2021, 3, 1)], "C": []}
    calendar_rows = [
        (symbol, day) for symbol in quote_dates for day in quote_dates[symbol]
    ]
    calendar_df = create_df(
        spark,
        [*calendar_rows, *calendar_rows, ("A", None)],
        "symbol string, quote_date date",
    )
    request_rows = [
        (s, rules.first_request_date + timedelta(n), "ok")
        for s in quote_dates
        for n in range(201)
    ]
    requests_df = create_df(
        spark, request_rows, "symbol string, request_date date, status string"
    )

    result_df = add_next_quote_date(
        requests_df, build_next_quote_date_lookup(calendar_df, rules)
    )
    assert sorted(
        result_df.select("symbol", "request_date", "quote_date").collect()
    ) == [
        (
            symbol,
            day,
            next(
                (quote_date for quote_date in quote_dates[symbol] if quote_date >= day),
                None,
            ),
        )
        for symbol, day, _ in request_rows
    ]
    assert "lambda" not in result_df._jdf.queryExecution().optimizedPlan().toString()
