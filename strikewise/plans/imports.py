"""Initial load jobs that populate a data directory from CSV files on disk."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strikewise.operators.quotes import QUOTE_FIELDS
from strikewise.runtime import run_concurrently, union_all
from strikewise.sources import csv_files, vendor
from strikewise.sources.csv_files import Dialect, LoadResult
from strikewise.sources.storage import (
    exists,
    read_marker,
    write_marker,
    write_table_once,
)
from strikewise.sources.tables import SCHEMAS, input_path, now_in_utc

TABLES = {
    "chain": "option_chain",
    "prices": "underlying_prices",
    "macro": "macro_daily",
}


def import_csv_files(
    spark: SparkSession,
    data_dir: str,
    chain: str,
    prices: str,
    macro: str,
    symbol: str | None = None,
    manifest: str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Import CSV files or directories into `data_dir`, and return imported and quarantined counts.

    For one underlying, pass its `symbol`. For several, the chain and price files need a `symbol`
    column, `symbol=<name>` partition directories, or `file_id=<n>` partition directories and a
    Parquet `manifest` with each `file_id`, `file_name` and `symbol`. The indicators may also be a
    `.parquet` export.

    Besides the three input tables, the job writes typed rows with their lineage to
    `imported/<feed>`, and rejected files and lines with a reason to `quarantine/<feed>`. A rerun
    resumes an interrupted import and adds nothing to a completed one. Tables from another source
    are never overwritten.
    """
    source_paths = {"chain": chain, "prices": prices, "macro": macro}
    _register_import(
        spark, data_dir, {**source_paths, "symbol": symbol, "dialect": repr(dialect)}
    )
    manifest_df = spark.read.parquet(manifest) if manifest else None

    def read_source(feed: vendor.Feed) -> LoadResult:
        path = source_paths[feed.name]
        if feed is vendor.MACRO and path.endswith(".parquet"):
            return csv_files.read_parquet_feed(spark, path, feed, dialect)
        return csv_files.read_feed(spark, path, feed, dialect, symbol, manifest_df)

    import_tasks = (
        partial(_store, spark, data_dir, f, cache(partial(read_source, f)))
        for f in vendor.FEEDS
    )
    return union_all(run_concurrently(spark, import_tasks))


def load_chain_history(
    spark: SparkSession, data_dir: str, history: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Load a full option chain CSV export of any size into the `imported/history` table.

    The file uses the chain's column names, plus a `note` that may contain quoted multiline text.
    Every well-formed record is loaded, including undated and duplicate ones, with its `record_no`
    and starting `line_no`. Malformed records go to `quarantine/history` with a reason. A rerun
    resumes an interrupted load.
    """
    marker_path = f"{data_dir}/imported/history.json"
    request = {"from": history, "as": repr(dialect)}
    if read_marker(spark, marker_path) not in (None, request):
        raise FileExistsError(f"{data_dir} already holds a history from another source")
    write_marker(spark, marker_path, **request)
    load = cache(partial(csv_files.read_feed, spark, history, vendor.HISTORY, dialect))

    def read_quotes() -> DataFrame:
        id_exprs = (
            "row_no AS record_no",
            "line_no",
            "try_cast(quote_id AS bigint) AS quote_id",
        )
        return load().rows.selectExpr(*id_exprs, "symbol", *QUOTE_FIELDS, "note")

    write_table_once(spark, lambda: load().rejects, f"{data_dir}/quarantine/history")
    return write_table_once(spark, read_quotes, f"{data_dir}/imported/history")


def _register_import(spark: SparkSession, data_dir: str, request: dict) -> None:
    """Record the import's sources in a marker file. Raise if `data_dir` has a different source."""
    marker_path = f"{data_dir}/imported/sources.json"
    previous_request = read_marker(spark, marker_path)
    if previous_request == request:
        return
    if previous_request or any(
        exists(spark, input_path(data_dir, table)) for table in TABLES.values()
    ):
        raise FileExistsError(f"{data_dir} already holds tables from another source")
    write_marker(spark, marker_path, **request)


def _store(
    spark: SparkSession,
    data_dir: str,
    feed: vendor.Feed,
    load: Callable[[], LoadResult],
) -> DataFrame:
    """Write a feed's three tables and return its counts. Source files are read only if needed."""
    table_name = TABLES[feed.name]
    valid_rows = write_table_once(
        spark, lambda: load().rows, f"{data_dir}/imported/{feed.name}"
    )
    rejects = write_table_once(
        spark, lambda: load().rejects, f"{data_dir}/quarantine/{feed.name}"
    )

    metadata_columns = {"quote_id": F.col("row_no"), "loaded_at": now_in_utc()}
    columns = (
        metadata_columns.get(field.name, F.col(field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(SCHEMAS[table_name])
    )
    write_table_once(
        spark, partial(valid_rows.select, *columns), input_path(data_dir, table_name)
    )
    return union_all([valid_rows.select(feed.dates[0]), rejects]).select(
        F.lit(feed.name).alias("feed"),
        F.count(feed.dates[0]).alias("imported_lines"),
        F.count("line").alias("quarantined_lines"),
        (F.count("reason") - F.count("line")).alias("rejected_files"),
    )
