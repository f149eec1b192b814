"""Strict parsers for vendor text fields. Invalid input returns null instead of raising."""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are too lenient for a price feed: they accept `1d`, `0x1p3`, `inf` and `2021-3`.
# Possessive quantifiers prevent backtracking, keeping matching linear on long malformed input.
NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
ISO_DATE = "yyyy-MM-dd"
DATE_PATTERN = r"^ *+(?!0000)\d{4}-\d\d-\d\d *+\z"


def parse_number(text: Column) -> Column:
    """Parse decimal text as a double, allowing a sign, point, exponent and surrounding spaces."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a valid calendar date in a numeric format, allowing surrounding spaces."""
    if date_format == ISO_DATE:
        return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))

    def token_to_regex(token: re.Match) -> str:
        return rf"\d{{{len(token[0])},{max(len(token[0]), 2)}}}"

    pattern = re.sub(
        r"([yMdHms])\1*", token_to_regex, re.escape(date_format.replace("'", ""))
    )
    parsed_date = F.when(
        text.rlike(rf"^ *+{pattern} *+\z"), F.try_to_date(F.trim(text), date_format)
    )
    return F.when(F.year(parsed_date) > 0, parsed_date)


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")
