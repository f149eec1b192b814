"""Vendor feed definitions, with validation and parsing for the table of delivered CSV files.

Fields are always resolved by header name. Vendors reorder and add columns, so a CSV schema, which
binds by position, would silently read the wrong ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.functions.options import map_values
from strikewise.functions.parsing import ISO_DATE
from strikewise.operators.quotes import (
    DATE_FIELDS,
    QUOTE_FIELDS,
    coerce_numeric,
    parse_dates,
)

BYTE_ORDER_MARK = "\ufeff"
# Characters trimmed from both ends of a header name.
NAME_PADDING = " []"


@dataclass(frozen=True)
class Feed:
    """A feed definition that maps internal column names to required CSV headers.

    Columns are numeric unless listed in `dates` or `texts`. If `needs_date` is set, a row is
    invalid when its first date column cannot be parsed.
    """

    name: str
    headers: Mapping[str, str]
    dates: tuple[str, ...]
    per_symbol: bool
    texts: tuple[str, ...] = ()
    needs_date: bool = True

    def parse(
        self, raw_df: DataFrame, date_formats: Sequence[str] = (ISO_DATE,)
    ) -> DataFrame:
        """Parse this feed's string columns into dates and numbers."""
        numeric_cols = [
            column for column in self.headers if column not in self.dates + self.texts
        ]
        return coerce_numeric(
            parse_dates(raw_df, self.dates, date_formats), numeric_cols
        )


# Each vendor feed's header names for the columns that the jobs require.
CHAIN = Feed(
    "chain", {field: field.upper() for field in QUOTE_FIELDS}, DATE_FIELDS, True
)
PRICES = Feed(
    "prices", {"price_date": "Date", "close_price": "Close"}, ("price_date",), True
)
MACRO = Feed(
    "macro",
    {
        "macro_date": "Date",
        "unemployment_rate": "Unemployment_rate",
        "gdp": "GDP",
        "m1": "M1",
        "m2": "M2",
        "fed_target_rate": "Fed_target_rate",
        "ccpi": "CCPI",
        "tb_yield_10y": "10y_tb_yield",
        "umich_inflation_expectation": "Umich_inflation_expectation",
    },
    ("macro_date",),
    False,
)
FEEDS = (CHAIN, PRICES, MACRO)
# A full option chain export that uses the internal column names, with a free-text note per quote.
HISTORY = Feed(
    "history",
    {name: name for name in ("quote_id", *QUOTE_FIELDS, "note")},
    DATE_FIELDS,
    per_symbol=True,
    texts=("quote_id", "note"),
    needs_date=False,
)


def _validate_headers(files: DataFrame) -> DataFrame:
    """Add each file's parsed `header` names and its validation `status`."""
    first_line = F.regexp_extract(
        "csv_text", rf"(?s)^{BYTE_ORDER_MARK}?(.*?)(?:\r?\n|\z)", 1
    )
    header = F.transform(
        F.split(first_line, ","), lambda name: F.btrim(name, F.lit(NAME_PADDING))
    )
    required = map_values(
        F.col("feed"), {f.name: F.lit(list(f.headers.values())) for f in FEEDS}
    )
    needs_symbol = F.col("feed").isin([feed.name for feed in FEEDS if feed.per_symbol])
    status = (
        F.when(required.isNull(), "unknown_feed")
        .when(needs_symbol & F.isnull("symbol"), "no_symbol")
        .when(F.isnull("csv_text") | (F.col("csv_text") == ""), "empty")
        .when(F.size(F.array_except(required, "header")) > 0, "missing_columns")
        .otherwise("ok")
    )
    return files.withColumn("header", header).withColumn("status", status)


def _explode_lines(validated_files: DataFrame) -> DataFrame:
    """Explode files into one row per `line`, header included, with `line_no` and `is_good`.

    `is_good` is set only for data lines. A rejected file yields one row with all three null.
    """
    lines = F.when(F.col("status") == "ok", F.split("csv_text", r"\r?\n"))
    is_data = (F.col("index") > 0) & (F.col("line") != "")
    comma_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(",")))
    return (
        validated_files.withColumn("width", F.size("header"))
        .select("*", F.posexplode_outer(lines).alias("index", "line"))
        .withColumn("line_no", F.col("index").cast("long") + 1)
        .withColumn("is_good", F.when(is_data, comma_count + 1 == F.col("width")))
        .drop("csv_text", "header", "width", "index")
    )


def check_files(files: DataFrame) -> DataFrame:
    """Return each file's `status` and the number of lines with valid and invalid field counts."""
    is_valid = F.col("is_good")
    return (
        _explode_lines(_validate_headers(files))
        .groupBy("file_id", "feed", "status")
        .agg(
            F.count_if(is_valid).alias("good_lines"),
            F.count_if(~is_valid).alias("bad_lines"),
        )
    )


def parse_delivered_rows(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse the valid lines of a feed's accepted files into typed rows with source file and line."""
    positions = {
        f"{c}_at": F.array_position("header", name) for c, name in feed.headers.items()
    }

    def get_field(column: str) -> Column:
        return F.element_at("fields", F.col(f"{column}_at").cast("int")).alias(column)

    lineage_cols = ["file_id", "line_no", *(["symbol"] if feed.per_symbol else [])]
    lines = _explode_lines(
        _validate_headers(files.filter(F.col("feed") == feed.name)).withColumns(
            positions
        )
    )
    # Parsing costs far more than shuffling, so rebalance first to spread large files across tasks.
    rebalanced = (
        lines.filter("is_good")
        .hint("rebalance")
        .withColumn("fields", F.split("line", ","))
    )
    return feed.parse(
        rebalanced.select(*lineage_cols, *map(get_field, feed.headers), "received_at")
    )


def rejects(files: DataFrame) -> DataFrame:
    """Return rejected files and the malformed lines of accepted files, each with a `reason`."""
    status = F.col("status")
    reason = F.when(status != "ok", status).when(~F.col("is_good"), "wrong_field_count")
    rejected = (
        _explode_lines(_validate_headers(files))
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
    )
    return rejected.select("file_id", "feed", "file_name", "line_no", "reason", "line")
