"""Skew-resistant running totals over ordered groups of any size.

A plain window processes each group in one task, and one group can hold a third of the data. Here,
each group is split into consecutive blocks. One window runs within each block, and another runs
over a one-row-per-block summary to compute each block's starting offset. The summary is joined on
the inner window's partition keys, so the input rows are shuffled only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strikewise.runtime import materialize


def preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    block_columns: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's exclusive running sum (`<name>_before`) and group total (`<name>_total`).

    Rows are grouped by `keys` and ordered by `block_columns`, then `order_by`; none of these
    columns may be null. The input is read twice, so it should be stored or materialized.
    """
    block_key = [*keys, *block_columns]
    preceding_blocks = preceding_rows_window(keys, block_columns)
    preceding_in_block = preceding_rows_window(block_key, order_by)
    block_totals = rows.groupBy(*block_key).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    block_summary = block_totals.select(
        *block_key,
        *(
            _sum_over(F.col(name), preceding_blocks).alias(f"{name}_before")
            for name in measures
        ),
        *(
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_total")
            for name in measures
        ),
    )
    return rows.join(block_summary, block_key, "left").withColumns(
        {
            f"{name}_before": F.col(f"{name}_before")
            + _sum_over(measure, preceding_in_block)
            for name, measure in measures.items()
        }
    )


def add_running_totals_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Apply `add_running_totals` to a sort key with no natural blocks, such as price.

    Range partitioning produces evenly sized blocks regardless of the value distribution.
    Pre-aggregate rows with equal `keys` and `order_by`, since they would all land in one block.
    """
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both reads the same partitions.
    return add_running_totals(
        materialize(partitioned), keys, ["range_no"], order_by, measures
    ).drop("range_no")


def _sum_over(measure: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(measure).over(window), F.lit(0))
