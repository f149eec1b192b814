"""Upsert rules for merging vendor deliveries into stored quotes and prices.

Every row carries lineage columns that determine the latest record per key. Merging is therefore
idempotent and independent of the order in which deliveries are applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikewise.domain import EXAMPLE_KEY
from strikewise.functions.options import explode_literals
from strikewise.operators.days import repartition_by_day
from strikewise.operators.legs import add_profit_labels
from strikewise.operators.slices import (
    label_best_bucket,
    outcome_measures,
    slice_totals,
)
from strikewise.runtime import join_lookup

# Initial load rows have a null `received_at`, which ranks them below every delivered row.
LINEAGE_COLUMNS = ("received_at", "file_id", "line_no")


def to_initial_load_rows(
    rows: DataFrame, columns: Sequence[str], line_no: str | None = None
) -> DataFrame:
    """Add lineage columns for the initial load. For duplicate keys, the highest line number wins."""
    return rows.select(
        *columns,
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("long").alias("file_id"),
        (F.col(line_no) if line_no else F.lit(None)).cast("long").alias("line_no"),
        F.lit(True).alias("in_first_load"),
    )


def to_delivery_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project rows from vendor files onto the stored table's schema."""
    return rows.select(*columns, *LINEAGE_COLUMNS, F.lit(False).alias("in_first_load"))


def most_recent(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the latest row by lineage with all its values, including nulls."""
    value_cols = [name for name in rows.columns if name not in (*key, "in_first_load")]
    recency_window = Window.partitionBy(*key).orderBy(*map(F.desc, LINEAGE_COLUMNS))
    unbounded_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Adding 0 normalises -0.0 to 0.0, so the key is the same regardless of which row is kept.
    normalised_keys = {
        n: F.col(n) + 0.0 for n, dtype in rows.dtypes if n in key and dtype == "double"
    }
    ranked_df = repartition_by_day(rows.withColumns(normalised_keys), key).select(
        *(*key, *value_cols),
        F.bool_or("in_first_load").over(unbounded_window).alias("in_first_load"),
        F.row_number().over(recency_window).alias("recency"),
    )
    return ranked_df.filter("recency = 1").drop("recency")


def with_merge_action(merged_df: DataFrame) -> DataFrame:
    """Replace the lineage columns with the merge `action`: `kept`, `updated` or `inserted`."""
    action = (
        F.when(F.isnull("file_id"), "kept")
        .when(F.col("in_first_load"), "updated")
        .otherwise("inserted")
    )
    return merged_df.withColumn("action", action).drop(
        *LINEAGE_COLUMNS, "in_first_load"
    )


def compute_label_changes(legs: DataFrame, new_closes: DataFrame) -> DataFrame:
    """Return each example's label and best win rate before and after new closes, with a `changed` flag.

    The `old` and `new` versions come from a single scan of the settled legs. Legs settled from the
    option chain keep their price, which takes precedence over any closing price.
    """
    closes = new_closes.select(
        "symbol", F.col("price_date").alias("expire_date"), "close_price"
    )
    version = F.col("version")
    versions = ("old", "new")
    keeps_price = (version == "old") | (F.col("settle_source") == "chain")
    price = F.when(keeps_price, F.col("settle_price")).otherwise(F.col("close_price"))
    versioned_legs = (
        join_lookup(legs, closes, ["symbol", "expire_date"])
        .withColumn("version", explode_literals(versions))
        .withColumn("settle_price", price)
    )
    pivot_exprs = (
        F.max(F.when(version == name, F.col(column))).alias(f"{name}_{metric}")
        for metric, column in {"label": "label", "win_rate": "best_rate"}.items()
        for name in versions
    )
    return (
        label_best_bucket(
            slice_totals(
                add_profit_labels(versioned_legs), *outcome_measures(), by=["version"]
            )
        )
        .groupBy(*EXAMPLE_KEY)
        .agg(*pivot_exprs)
        .withColumn(
            "changed", F.expr("old_label != new_label OR old_win_rate != new_win_rate")
        )
    )
