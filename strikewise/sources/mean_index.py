"""Range index for finding the values that cross a mean when it is updated, without a full scan.

Both volatility flags compare against a full-history mean, which changes with every delivery.
Only a few flags flip, though: those whose value lies between the old and new means.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strikewise.domain import IV_TOLERANCE, SLICE_KEY
from strikewise.functions.options import flag_above, symbol_shard
from strikewise.functions.parsing import finite_or_null, is_finite
from strikewise.operators.days import repartition_by_day
from strikewise.operators.history import HISTORY_KEY
from strikewise.runtime import Lookup
from strikewise.sources.change_table import ChangeTable, add_up
from strikewise.sources.versioned_table import VersionedTable

NUM_SHARDS = 64
ENTRY_SCHEMA = """shard int, distance double, symbol string, side string, quote_date date, dte double,
    value double, weight bigint"""


class MeanIndex:
    """Stores each history's mean and its slice values, sorted by `distance` from an anchor.

    The anchor is the history's initial mean. Later means stay close to it, so regardless of each
    history's level, the crossed values fall in one narrow distance range per symbol shard. These
    ranges are pushed down as scan filters. An entry's `weight` is the number of times the value
    occurs in the slice; an entry is retracted by appending it with the weight negated.
    """

    def __init__(self, spark: SparkSession, path: str):
        totals_ddl = "total double, counted bigint, anchor double"
        self._means = VersionedTable(
            spark, f"{path}/means", "symbol string, side string", totals_ddl
        )
        schema = StructType.fromDDL(ENTRY_SCHEMA)
        key = schema.names[:-1]
        self._entries = ChangeTable(
            spark, f"{path}/entries", schema, key, _net, ["shard"]
        )

    def totals(self, version: int) -> DataFrame:
        """Return the sum (`total`), count (`counted`) and `mean` of each history's values."""
        stored = self._means.read_some(version).drop("anchor")
        return stored.withColumn("mean", F.try_divide("total", "counted"))

    def move_means(
        self, version: int, compute_totals: Callable[[], DataFrame]
    ) -> Lookup:
        """Write the new totals for all histories affected by a version.

        Returns those histories with their `old_mean` and `mean`, for `add` and `crossings`.
        """

        def build_changes() -> DataFrame:
            stored = self._means.read_some(version - 1)
            before_df = stored.selectExpr(
                *HISTORY_KEY, "struct(total, counted, anchor) AS before"
            )
            initial_mean = finite_or_null(F.try_divide("total", "counted"))
            anchor = F.coalesce("before.anchor", initial_mean, F.lit(0.0)).alias(
                "anchor"
            )
            after = F.struct("total", "counted", anchor).alias("after")
            joined_df = compute_totals().join(before_df, list(HISTORY_KEY), "left")
            return joined_df.select(*HISTORY_KEY, "before", after)

        mean_updates = self._means.write(version, build_changes).selectExpr(
            *(*HISTORY_KEY, "after.anchor", "before IS NOT NULL AS has_entries"),
            "try_divide(before.total, before.counted) AS old_mean",
            "try_divide(after.total, after.counted) AS mean",
        )
        return Lookup(mean_updates, HISTORY_KEY)

    def add(self, version: int, mean_updates: Lookup, entries: DataFrame) -> None:
        """Write a version's index entries, each with a slice key, a `value` and a `weight`."""
        index_rows = mean_updates.join_to(
            entries.filter("value IS NOT NULL"), "inner"
        ).select(
            symbol_shard(NUM_SHARDS),
            (F.col("value") - F.col("anchor")).alias("distance"),
            *(*SLICE_KEY, "value", "weight"),
        )
        # Version 1 can skip aggregation: it has no retractions, and duplicates are summed on read.
        self._entries.merge(f"version-{version}", index_rows, fold=version > 1)

    def crossings(self, version: int, mean_updates: Lookup) -> DataFrame:
        """Return the slices in which values stored before `version` have crossed the mean.

        `gained` is the net change in the number of those values that are above the mean.
        """
        value = F.col("value")
        flag_delta = flag_above(value, F.col("mean")) - flag_above(
            value, F.col("old_mean")
        )
        return (
            mean_updates.join_to(self.passed_entries(version, mean_updates), "inner")
            .filter(flag_delta != 0)
            .groupBy(*SLICE_KEY)
            .agg(F.sum(flag_delta * F.col("weight")).alias("gained"))
        )

    def passed_entries(self, version: int, mean_updates: Lookup) -> DataFrame:
        """Return entries stored before `version` in the ranges spanned by the old and new means."""
        entries = self._entries.read_some(version - 1)
        if version == 1 or mean_updates.is_empty():
            return entries.limit(0)
        means = (F.col("old_mean"), F.col("mean"))
        anchor = F.col("anchor")
        are_finite = is_finite(means[0]) & is_finite(means[1])
        low = F.when(are_finite, F.least(*means) - anchor).otherwise(-math.inf)
        high = F.when(
            are_finite, F.greatest(*means) + 2 * IV_TOLERANCE - anchor
        ).otherwise(math.inf)
        changed = mean_updates.table.filter(
            "has_entries AND old_mean IS DISTINCT FROM mean"
        )
        ranges = (
            changed.groupBy(symbol_shard(NUM_SHARDS))
            .agg(F.min(low), F.max(high))
            .collect()
        )
        predicates = (
            f"shard = {shard} AND distance >= double('{start}') AND distance <= double('{end}')"
            for shard, start, end in ranges
        )
        return entries.filter(" OR ".join(["false", *predicates]))


def _net(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    return add_up(repartition_by_day(entries, key), key).filter("weight != 0")
