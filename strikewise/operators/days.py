"""Repartitioning that co-locates rows for the same underlying and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# AQE coalesces these partitions to its advisory size, but coalescing cannot increase their number.
MIN_PARTITION_GROUPS = 512


def repartition_by_day(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by day ahead of an operation on `key` that gains little from map-side reduction.

    Rows from the same day share most values. Co-locating them improves compression of shuffle and
    output files, and lets later aggregations by day or slice reduce them map-side. If `key` lacks
    `symbol` or `quote_date`, partitioning is left to the downstream operation.
    """
    if not {"symbol", "quote_date"} <= set(key):
        return df
    num_partitions = max(
        MIN_PARTITION_GROUPS,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partition_cols = (name for name in ("symbol", "side", "quote_date") if name in key)
    return df.hint("rebalance", num_partitions, *partition_cols)
