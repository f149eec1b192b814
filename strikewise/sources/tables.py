"""Input table readers and explicit schemas. Schemas are never inferred from the files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import INDICATORS

# Timestamps are UTC and stored without a zone, so no result depends on the session's time zone.
SCHEMAS = {
    "option_chain": """
        quote_id bigint, symbol string, quote_date string, expire_date string,
        dte double, underlying_last double, strike double,
        c_last string, c_iv string, c_volume string,
        p_last string, p_iv string, p_volume string,
        loaded_at timestamp_ntz""",
    "underlying_prices": "symbol string, price_date date, close_price double",
    "macro_daily": "macro_date date, "
    + ", ".join(f"{name} double" for name in INDICATORS),
    "requests": """
        request_id bigint, symbol string, request_date date, outlook string, volatility string,
        horizon_days double, submitted_at timestamp_ntz""",
    "vendor_files": """
        file_id bigint, feed string, symbol string, file_name string, received_at timestamp_ntz,
        csv_text string""",
    "forest_nodes": """
        strategy string, tree_no bigint, node_no bigint, feature string, threshold double,
        leaf_itm double, leaf_atm double, leaf_otm double""",
    "run_metrics": "run_id bigint, metric string, metric_value double, logged_at timestamp_ntz",
}
SCHEMAS["live_requests"] = SCHEMAS["requests"]
# Maximum files per micro-batch. A larger backlog is processed over several batches.
FILES_PER_BATCH = 10_000


def now_in_utc() -> Column:
    """Return the current UTC time as a `timestamp_ntz`, matching the table schemas."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, table: str, path: str | None = None
) -> DataFrame:
    """Read an input table from `data_dir`, or from `path` if given."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        path or input_path(data_dir, table)
    )


def read_input_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream an input table from Parquet files as they arrive in `landing_dir`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    return reader.parquet(landing_dir)


def empty_input(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty input table, useful for resolving the schemas of derived tables."""
    return spark.read.schema(SCHEMAS[table]).parquet()
