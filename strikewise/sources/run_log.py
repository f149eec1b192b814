"""The run log: an append-only table with the metrics of every training run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.sources.storage import read_table
from strikewise.sources.tables import SCHEMAS, now_in_utc


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the run log, or return an empty DataFrame if nothing has been logged yet."""
    return read_table(spark, path, SCHEMAS["run_metrics"])


def next_run_id(run_log: DataFrame) -> int:
    """Return the maximum logged `run_id` plus one, or 1 if the log is empty."""
    max_run_id = run_log.agg(F.max("run_id")).first()[0]
    return 1 if max_run_id is None else max_run_id + 1


def write_metrics(metrics: DataFrame, path: str, run_id: int) -> None:
    """Append a run's metrics, skipping those already logged so that retries are idempotent."""
    logged = read_run_log(metrics.sparkSession, path).filter(F.col("run_id") == run_id)
    new_entries = metrics.join(logged, "metric", "anti").select(
        F.lit(run_id).cast("long").alias("run_id"),
        "metric",
        "metric_value",
        now_in_utc().alias("logged_at"),
    )
    # Write a run's 16 entries to a single file so that the append is atomic.
    new_entries.repartition(1).write.mode("append").parquet(path)
