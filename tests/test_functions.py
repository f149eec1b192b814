"""Edge-case tests for column expressions."""

import json
import math
import random
from datetime import date

from pyspark.sql import functions as F

from strikewise.domain import BUCKETS
from strikewise.functions.options import (
    decode_moneyness,
    encode_moneyness,
    most_likely_bucket,
)
from strikewise.operators.quotes import coerce_numeric, parse_dates
from tests.support import create_df


def test_coerce_numeric_accepts_only_plain_decimal_strings(spark):
    valid = {" 12.340000": 12.34, "+.5": 0.5, "2.": 2.0, "-1E-2  ": -0.01, "007": 7.0}
    # Synthetic invalid values, some of which a plain cast would accept.
    invalid = [
        "",
        " ",
        "1,204",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "nan",
        "Infinity",
        "1e999",
        "\t1",
    ]
    invalid += ["1\n", "\xa01", "1 2", "--1", ".", "e5", "٣", "9" * 100_000 + "x", None]
    input_df = create_df(
        spark,
        [(text, text) for text in [*valid, *invalid]],
        "text string, value string",
    )
    assert dict(coerce_numeric(input_df, ["value"]).collect()) == valid | dict.fromkeys(
        invalid
    )


def test_parse_dates_accepts_only_valid_full_iso_dates(spark):
    valid = {" 2021-12-31": date(2021, 12, 31), "2020-02-29  ": date(2020, 2, 29)}
    invalid = [
        "2021-02-29",
        "2021-1-1",
        "2021",
        "2021-12-31T00",
        "2021-12-31 10:00",
        "12021-01-01",
    ]
    invalid += ["0000-01-01", "\t2021-12-31", "2021-12-31\n", "", None]
    input_df = create_df(
        spark,
        [(text, text) for text in [*valid, *invalid]],
        "text string, value string",
    )
    assert dict(parse_dates(input_df, ["value"]).collect()) == valid | dict.fromkeys(
        invalid
    )


def test_moneyness_encoding_round_trips(spark):
    code = encode_moneyness(F.col("name"))
    buckets_df = create_df(
        spark, [(name,) for name in (*BUCKETS, "itm")], "name string"
    )
    buckets_by_code = dict(buckets_df.select(code, decode_moneyness(code)).collect())
    assert buckets_by_code == {-1: "ITM", 0: "ATM", 1: "OTM", None: None}


def test_most_likely_bucket_breaks_ties_by_lowest_code(spark):
    cases = [
        (0.4, 0.4, 0.2, -1),
        (0.4, 0.2, 0.4, -1),
        (0.2, 0.4, 0.4, 0),
        (0.3, 0.3, 0.4, 1),
    ]
    votes_df = create_df(
        spark, [*cases, (None,) * 4], "itm double, atm double, otm double, expected int"
    )
    predicted_code = most_likely_bucket(F.col("itm"), F.col("atm"), F.col("otm"))
    assert votes_df.filter(~predicted_code.eqNullSafe(F.col("expected"))).isEmpty()
