"""Spark runtime utilities: sessions, shared storage, checkpoints and size-aware lookup joins."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

Result = TypeVar("Result")

# Session config key for the maximum size, in bytes, of a broadcast lookup table.
BROADCAST_BYTES = "spark.strikewise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "strikewise") -> SparkSession.Builder:
    """Return a session builder with project defaults. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, shared by all executors."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="strikewise-")
        )
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared folder."""
    return out_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so they are computed once and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return them with `measures` computed in that pass, as JSON values."""
    metrics_struct = F.struct(
        *(measure.alias(name) for name, measure in measures.items())
    )
    observed = rows.observe(
        "measures", F.to_json(metrics_struct, {"ignoreNullFields": "false"})
    )
    table = materialize(observed)
    # An `Observation` would block on a listener event, which can be dropped under heavy load.
    metrics = observed._jdf.queryExecution().observedMetrics()
    return table, json.loads(metrics.apply("measures").getString(0))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast size limit in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table and return whether its estimated size is within the broadcast limit."""
    return table.select(_total_bytes(table)).first()[0] <= get_broadcast_limit(
        table.sparkSession
    )


def _total_bytes(table: DataFrame) -> Column:
    row_bytes = sum(
        _value_bytes(F.col(field.name), field.dataType) for field in table.schema
    )
    return F.coalesce(F.sum(F.lit(row_bytes)), F.lit(0))


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes, including nested data. Fixed-width types return an int."""
    if isinstance(data_type, StructType):
        return (
            sum(_value_bytes(value[field.name], field.dataType) for field in data_type)
            + 16
        )
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        return F.coalesce(_element_bytes(value, data_type.elementType), F.lit(0)) + 24
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    return 8


def _element_bytes(array_col: Column, element_type: DataType) -> Column:
    element_size = _value_bytes(array_col[0], element_type)
    if isinstance(element_size, int):
        return F.array_size(array_col).cast("long") * element_size
    return F.aggregate(
        array_col,
        F.lit(0).cast("long"),
        lambda acc, x: acc + _value_bytes(x, element_type),
    )


class Lookup:
    """A materialized lookup table that chooses its join strategy based on its measured size.

    Spark's size estimates for derived tables are unreliable, so the size and any extra `measures`
    are computed during materialization. Small tables are broadcast to avoid shuffling the other
    side. Large tables use a shuffle join in which adaptive execution splits skewed keys.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], **measures: Column):
        self.table, self.measures = materialize_with_metrics(
            table, bytes=_total_bytes(table), **measures
        )
        self._on = list(on)
        self._is_small = self.measures["bytes"] <= get_broadcast_limit(
            table.sparkSession
        )

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self.measures["bytes"] == 0

    def narrowed_to(self, rows: DataFrame) -> "Lookup":
        """Filter the lookup to the join keys in `rows` if it is too large to broadcast.

        This costs an extra scan of those keys, and is worthwhile when their cardinality is low.
        """
        if self._is_small:
            return self
        distinct_keys = rows.select(*self._on).distinct()
        return Lookup(
            join_lookup(self.table, distinct_keys, self._on, "semi"), self._on
        )

    def join_to(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join `rows`, as the left side, with the lookup table."""
        return self._join(rows, self.table, self._on, how)

    def _join(
        self, rows: DataFrame, table: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        if self._is_small:
            return rows.join(F.broadcast(table), on, how)
        return skew_join(rows, table, on, how)


def skew_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join that lets adaptive execution split skewed keys across tasks."""
    # Spark skips skew optimization if a join shares its partitioning with an upstream or downstream
    # operator. The extra join key prevents that, and its compressed size is negligible.
    left, right = (
        df.withColumn("key_mark", F.xxhash64(*on) == 0) for df in (rows, table)
    )
    return left.join(right, [*on, "key_mark"], how).drop("key_mark")


def join_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` with a derived table through a single-use `Lookup`."""
    return Lookup(table, on).join_to(rows, how)


def build_isin_filter(table: DataFrame, *columns: str) -> Column:
    """Build an IN filter for predicate pushdown from the distinct values of `columns` in `table`.

    Values are collected to the driver, so use low-cardinality columns such as day, month or shard.
    """
    distinct_values = table.agg(
        *(F.collect_set(F.col(name).cast("string")) for name in columns)
    ).first()
    dtypes, predicates = dict(table.dtypes), []
    for name, values in zip(columns, distinct_values, strict=True):
        literals = ", ".join(
            f"CAST('{value}' AS {dtypes[name]})" for value in sorted(values)
        )
        predicates.append(f"{name} IN ({literals})" if values else "false")
    return F.expr(" AND ".join(predicates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
