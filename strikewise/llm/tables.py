"""Corpus table schemas and helpers for reading, checkpointing and splitting DataFrames."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.runtime import fits_broadcast, materialize
from strikewise.sources.tables import input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting_lock = threading.Lock()


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and delete its upstream shuffle files.

    These jobs shuffle roughly their full input several times. If cleanup were left to the garbage
    collector, all of those files would accumulate on the executors' disks.
    """
    conf = df.sparkSession.conf
    with _setting_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            # A DataFrame captures this setting when it is created.
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
    return materialize(cleanup_enabled_df)


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match the materialized `keys` and rows that cannot.

    The split needs no shuffle, so a downstream join only has to shuffle the first DataFrame. If
    `keys` is too large to broadcast, the first DataFrame contains all rows.
    """
    if not fits_broadcast(keys):
        return df, df.limit(0)
    broadcast_keys = F.broadcast(keys)
    return df.join(broadcast_keys, keys.columns, "semi"), df.join(
        broadcast_keys, keys.columns, "anti"
    )
