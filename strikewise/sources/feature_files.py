"""Read and write CSV exports of per-slice training features, for serving or spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.operators.features import EXAMPLE_VALUE_COLUMNS
from strikewise.operators.history import add_slice_row_ids

COLUMN_TYPES = {
    "dataset": "string",
    "symbol": "string",
    "side": "string",
    "row_id": "bigint",
    "quote_date": "date",
    "dte": "double",
    **{
        name: "int" if name in ("iv_flag", "label") else "double"
        for name in EXAMPLE_VALUE_COLUMNS
    },
}
# `row_id` comes first so that a symbol cannot be mistaken for a comment or a byte order mark.
FILE_COLUMNS = ("row_id", *(name for name in COLUMN_TYPES if name != "row_id"))
# These options round-trip any symbol, including commas, quotes, line breaks and surrounding spaces.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multi-line CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 500_000


def write_feature_files(examples: DataFrame, path: str) -> None:
    """Write the long strategies' examples as `call_train`, `call_test`, `put_train`, `put_test`.

    Short strategies are omitted because they have the same features. Row IDs are assigned before
    the train/test split, and each dataset is written to a `dataset=<name>` partition. `examples`
    should already be stored or materialized.
    """
    rows = add_slice_row_ids(
        examples.filter(F.col("strategy").isin("long_call", "long_put"))
    )
    with_dataset = rows.withColumn("dataset", F.concat_ws("_", "side", "split")).select(
        *FILE_COLUMNS
    )
    writer = with_dataset.write.options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static"
    )
    writer.mode("overwrite").partitionBy("dataset").csv(path)


def read_feature_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all four datasets, returning one row per slice with its source `dataset`."""
    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in FILE_COLUMNS)
    rows = spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        path, schema
    )
    # CSV does not distinguish empty strings from nulls, and `symbol` is never null.
    return rows.fillna("", subset=["symbol"]).select(*COLUMN_TYPES)
