"""Read a feed's CSV files so that every line is either loaded or rejected.

Spark's CSV reader applies one header to all files and pads or truncates lines that don't match it.
This module instead reads files as blocks of lines, regardless of their size or number. A metadata
table with one row per block supplies each line's file header and line number, so no task needs a
whole file. The raw text is never copied: each record is parsed once, in the task that reads it, and
only typed rows are stored.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strikewise.operators.ordered import (
    preceding_rows_window,
    add_running_totals_by_range,
)
from strikewise.runtime import (
    join_lookup,
    materialize,
    resolve_output_folder,
    union_all,
)
from strikewise.sources import csv_records
from strikewise.sources.csv_records import FIELD, ends_in_quotes
from strikewise.sources.storage import write_table
from strikewise.sources.vendor import NAME_PADDING, Feed

FILE_ORDER_COLUMNS = ("file_name", "file_id", "path", "first_line")
# File-level metadata required to parse a record.
LAYOUT_COLUMNS = ("file_symbol", "width", "places")
REJECT_COLUMNS = ("path", "file_id", "line_no", "reason", "line")
# Matches a field whose enclosing quotes, if any, can be stripped without changing how it parses.
SIMPLE_FIELD = r'(?:"[^",]*+"|[^",]*+)'
# Minimum file count at which reading small files whole is worth a second file listing.
MANY_FILES = 32


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options: accepted date formats (numeric Spark patterns) and quote handling.

    With `quoting` "double", a quoted field may contain commas, doubled quotes and line breaks, and
    a quote still open after `record_lines` lines is treated as unmatched. With "none", every comma
    ends a field and every line break ends a record.
    """

    date_formats: tuple[str, ...] = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy-MM-dd 00:00:00")
    quoting: str = "double"
    record_lines: int = 100_000

    def __post_init__(self):
        if self.quoting not in ("double", "none"):
            raise ValueError(f"Unknown quoting: {self.quoting}")

    def records(self, blocks: DataFrame, block_metadata: DataFrame) -> DataFrame:
        """Split blocks into one `line` per record, with `LAYOUT_COLUMNS`. Includes empty lines."""
        if self.quoting == "none":
            return csv_records.split_plain_records(
                blocks, block_metadata, LAYOUT_COLUMNS
            )
        return csv_records.split_quoted_records(
            blocks, block_metadata, LAYOUT_COLUMNS, self.record_lines
        )

    def fields(self, record: Column, known_simple: Column | bool = False) -> Column:
        """Split a record into fields, or return null if it has an unclosed quote.

        Records flagged `known_simple` skip quote-aware parsing and are split on commas.
        """
        if self.quoting == "none":
            return F.split(record, ",")

        def unquote(text: Column) -> Column:
            unquoted = F.regexp_replace(text, r'^ *"|" *\z|"(")', "$1")
            return F.when(F.ltrim(text).startswith('"'), unquoted).otherwise(text)

        raw_fields = F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({FIELD}),")
        )
        is_simple = record.rlike(rf"\A{SIMPLE_FIELD}(?:,{SIMPLE_FIELD})*+\z")
        simple_fields = F.split(F.replace(record, F.lit('"')), ",")
        fast_path = F.when(
            F.lit(known_simple) | ~record.contains('"') | is_simple, simple_fields
        )
        return fast_path.when(~ends_in_quotes(record), F.transform(raw_fields, unquote))


class LoadResult(NamedTuple):
    """A feed's typed `rows` and its `rejects`. Each rejected row has a `reason`."""

    rows: DataFrame
    rejects: DataFrame


def read_feed(
    spark: SparkSession,
    path: str,
    feed: Feed,
    dialect: Dialect = Dialect(),
    symbol: str | None = None,
    manifest: DataFrame | None = None,
) -> LoadResult:
    """Read a file, or a directory recursively, resolving columns by each file's own header.

    Rows get a `file_id`, a `line_no` and a consecutive `row_no` ordered by file name and line.
    The underlying is `symbol` if given, otherwise it comes from a `symbol=<name>` directory or a
    `symbol` column. Files in `file_id=<n>` directories can take `file_name` and `symbol` from a
    `manifest` instead.

    A multi-line record gets the number of its first line, regardless of how the file is split.
    Whole files are rejected as `no_symbol`, `empty` or `missing_columns`, and records as
    `open_quote`, `wrong_field_count` or `no_date`. Any other unparseable value becomes null.
    """
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    paths = _list_input_files(text)
    binary_files = None
    if len(paths) >= MANY_FILES:
        binary_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    blocks = csv_records.read_blocks(text, binary_files)
    paths_df = spark.createDataFrame(paths, "path string").select(
        _normalize_path("path")
    )
    files = _add_file_metadata(paths_df, symbol, manifest)
    block_metadata = materialize(
        _validate_headers(
            files.join(_build_block_metadata(blocks, dialect), "path", "left"),
            feed,
            dialect,
        )
    )
    block_texts = blocks.select("block", "text", "is_simple")
    records = dialect.records(block_texts, block_metadata.filter("status = 'ok'"))
    parsed = write_table(
        _parse_records(records, feed, dialect), resolve_output_folder(spark, None)
    )
    block_sources = block_metadata.select("block", "path", "file_id")
    rejected_files = block_metadata.filter("status != 'ok'").selectExpr(
        "path", "file_id", "status AS reason"
    )
    rejected_records = parsed.filter("reason IS NOT NULL").join(block_sources, "block")
    rejects = union_all([rejected_records, rejected_files.distinct()])
    rows = _add_row_numbers(parsed.filter("reason IS NULL"), block_metadata)
    columns = ["row_no", "file_id", "line_no", *_value_columns(feed)]
    return LoadResult(rows.select(*columns), rejects.select(*REJECT_COLUMNS))


def read_parquet_feed(
    spark: SparkSession, path: str, feed: Feed, dialect: Dialect = Dialect()
) -> LoadResult:
    """Read a feed without underlyings, such as the indicator sheet, from a Parquet export."""
    source = spark.read.parquet(path)
    string_columns = (
        source[header].cast("string").alias(column)
        for column, header in feed.headers.items()
    )
    raw_rows = source.select(*string_columns, F.to_json(F.struct("*")).alias("line"))
    parsed = feed.parse(raw_rows, dialect.date_formats)
    has_date = F.isnotnull(feed.dates[0])
    null_long = F.lit(None).cast("long")
    lineage_columns = {"path": F.lit(path), "file_id": null_long, "line_no": null_long}
    rejects = parsed.filter(~has_date).withColumns(
        {**lineage_columns, "reason": F.lit("no_date")}
    )
    return LoadResult(
        parsed.filter(has_date).drop("line"), rejects.select(*REJECT_COLUMNS)
    )


def _strip_carriage_return(record: Column) -> Column:
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def _value_columns(feed: Feed) -> list[str]:
    return [*(["symbol"] if feed.per_symbol else []), *feed.headers]


def _list_input_files(text: DataFrame) -> list[tuple[str]]:
    """Return the path of every file in a scan, including empty files."""
    # Avoid PySpark's `inputFiles`, which makes one JVM call per path.
    paths = text.sparkSession._jvm.scala.Predef.genericWrapArray(text._jdf.inputFiles())
    return [(path,) for path in paths.mkString("\n").split("\n") if path]


def _normalize_path(uri_column: str) -> Column:
    return F.regexp_replace(uri_column, "^([^/]*)///", "$1/").alias("path")


def _add_file_metadata(
    files: DataFrame, symbol: str | None, manifest: DataFrame | None
) -> DataFrame:
    """Add each file's `file_id`, `file_name` and `file_symbol`."""

    def url_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    def get_partition_value(name: str) -> Column:
        values = F.regexp_extract_all("path", F.lit(f"/{name}=([^/]+)(?=/)"))
        # Decode twice: the value is escaped in the directory name and again in the file URI.
        return url_decode(url_decode(F.try_element_at(values, F.lit(-1))))

    name_candidates = [url_decode(F.col("path"))]
    symbol_candidates = [get_partition_value("symbol")]
    files = files.withColumn("file_id", get_partition_value("file_id").try_cast("long"))
    if manifest is not None:
        files = files.join(
            manifest.select("file_id", "file_name", "symbol"), "file_id", "left"
        )
        name_candidates = ["file_name", *name_candidates]
        symbol_candidates = ["symbol", *symbol_candidates]
    return files.select(
        *("path", "file_id"),
        F.coalesce(*name_candidates).alias("file_name"),
        F.coalesce(F.lit(symbol), *symbol_candidates).alias("file_symbol"),
    )


def _build_block_metadata(blocks: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each block's `first_line` and its file's `header` and `file_lines`, without text."""
    text = F.col("text")
    file_window = Window.partitionBy("path")
    boundaries = csv_records.quote_boundaries(text, F.col("is_simple")).alias("edges")
    boundary_columns = [boundaries] if dialect.quoting == "double" else []
    block_stats = blocks.select(
        *(_normalize_path("path"), "split_start", "block", *boundary_columns),
        csv_records.count_line_feeds(text).alias("lines"),
        _strip_carriage_return(F.col("header")).alias("header"),
    )
    preceding_lines = F.sum("lines").over(
        preceding_rows_window(["path"], ["split_start", "block"])
    )
    return block_stats.withColumns(
        {
            "first_line": F.coalesce(preceding_lines, F.lit(0)) + 1,
            "header": F.max("header").over(file_window),
            "file_lines": F.sum("lines").over(file_window),
        }
    )


def _validate_headers(
    block_metadata: DataFrame, feed: Feed, dialect: Dialect
) -> DataFrame:
    """Add the file's `status`, header field count (`width`) and column positions (`places`)."""
    raw_names = dialect.fields(F.col("header_line"))
    header = F.transform(raw_names, lambda name: F.btrim(name, F.lit(NAME_PADDING)))
    expected_headers = {**feed.headers, "symbol": "symbol"}
    positions = (
        F.array_position("header", name).cast("int").alias(c)
        for c, name in expected_headers.items()
    )
    lacks_symbol = F.isnull("file_symbol") & ~F.array_contains(
        "header", "symbol"
    ).eqNullSafe(True)
    status = (
        F.when(lacks_symbol & F.lit(feed.per_symbol), "no_symbol")
        .when(
            F.expr("header_line IS NULL OR (header_line = '' AND file_lines = 1)"),
            "empty",
        )
        .when(
            F.size(F.array_except(F.lit(list(feed.headers.values())), "header")) == 0,
            "ok",
        )
        .otherwise("missing_columns")
    )
    with_header = block_metadata.withColumnRenamed("header", "header_line").withColumn(
        "header", header
    )
    return with_header.select(
        *(name for name in block_metadata.columns if name != "header"),
        status.alias("status"),
        F.size("header").alias("width"),
        F.struct(*positions).alias("places"),
    )


def _parse_records(records: DataFrame, feed: Feed, dialect: Dialect) -> DataFrame:
    """Parse typed fields. Valid records get a `position`; rejects get a `line` and `reason`."""

    def get_field(column: str) -> Column:
        return F.get("fields", F.col("places")[column] - 1)

    raw_rows = (
        records.filter(~F.col("line").isin("", "\r"))
        .withColumn("line", _strip_carriage_return(F.col("line")))
        .withColumn("fields", dialect.fields(F.col("line"), F.col("is_simple")))
        .withColumns({column: get_field(column) for column in feed.headers})
        .withColumn("symbol", F.coalesce("file_symbol", get_field("symbol")))
    )
    reject_reason = (
        F.when(F.isnull("fields"), "open_quote")
        .when(F.size("fields") != F.col("width"), "wrong_field_count")
        .when(F.isnull(feed.dates[0]) & F.lit(feed.needs_date), "no_date")
    )
    validated = feed.parse(raw_rows, dialect.date_formats).withColumn(
        "reason", reject_reason
    )
    return validated.select(
        *("block", "line_no", *_value_columns(feed), "reason"),
        F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
        # Generate IDs only for valid records, so they are consecutive within a block.
        F.when(F.isnull("reason"), F.monotonically_increasing_id()).alias("position"),
    )


def _add_row_numbers(rows: DataFrame, block_metadata: DataFrame) -> DataFrame:
    """Add `file_id` and `row_no` by joining a lookup table with one offset per block."""
    block_counts = rows.groupBy("block").agg(
        F.count("*").alias("size"), F.min("position").alias("low")
    )
    block_sizes = materialize(
        block_counts.join(block_metadata.select("block", *FILE_ORDER_COLUMNS), "block")
    )
    running_totals = add_running_totals_by_range(
        block_sizes, [], FILE_ORDER_COLUMNS, {"rows": F.col("size")}
    )
    offsets = running_totals.selectExpr(
        "block", "file_id", "rows_before + 1 - low AS row_offset"
    )
    with_offsets = join_lookup(rows, offsets, ["block"], "inner")
    return with_offsets.withColumn("row_no", F.col("position") + F.col("row_offset"))
