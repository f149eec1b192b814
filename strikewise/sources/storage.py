"""I/O for output tables and small marker files on any Hadoop-compatible file system."""

import json
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strikewise.runtime import Result, resolve_output_folder


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    page_rows: int | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if page_rows:
        # Small pages are rarely dictionary-encoded, so they rely on the compression codec.
        writer = writer.options(
            **{"parquet.page.row.count.limit": page_rows}, compression="zstd"
        )
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def write_scratch_table(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Materialize rows in the shared directory so readers can prune partitions and columns."""
    path = resolve_output_folder(rows.sparkSession, None)
    return write_table(rows.hint("rebalance", *partition_by), path, partition_by)


def write_table_once(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    path: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the table at `path`, building and writing it unless it is already marked complete."""
    marker = read_marker(spark, f"{path}/_finished")
    if marker is not None:
        schema = StructType.fromJson(marker["schema"])
        return read_table(spark, path, schema).select(schema.names)
    table = write_table(build(), path, partition_by)
    write_marker(spark, f"{path}/_finished", schema=table.schema.jsonValue())
    return table


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema. A missing table yields an empty DataFrame."""
    paths = [path] if exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths)


def append_batch(
    rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Idempotently write rows to a table's `batch_id` partition and read them back."""
    partition_path = f"{path}/batch_id={batch_id}"
    return write_table_once(
        rows.sparkSession, lambda: rows, partition_path, partition_by
    )


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all batches appended to a table, including the `batch_id` column."""
    return read_table(spark, path, StructType(list(schema)).add("batch_id", "long"))


def fingerprint(rows: DataFrame) -> str:
    """Return a short content hash of a set of distinct rows, to detect previously seen data."""
    count, digest = rows.agg(
        F.count("*"), F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))
    ).first()
    return f"{count}-{(digest or 0) % 2**64:016x}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def write_marker(spark: SparkSession, path: str, **metadata: object) -> None:
    """Write a small JSON completion marker containing `metadata`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Return a marker file's metadata, or None if the file is missing or truncated."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def run_once(
    spark: SparkSession,
    checkpoint_dir: str | None,
    task_key: object,
    func: Callable[[], Result],
) -> Result:
    """Run `func` and checkpoint its small result as JSON, or return an earlier run's decoded result.

    Checkpoints are keyed by `repr(task_key)`. If `checkpoint_dir` is None, `func` always runs.
    """
    if checkpoint_dir is None:
        return func()
    path = f"{checkpoint_dir}/done/{sha256(repr(task_key).encode()).hexdigest()}"
    marker = read_marker(spark, path)
    if marker is None:
        marker = {"task": repr(task_key), "result": func()}
        write_marker(spark, path, **marker)
    return marker["result"]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
