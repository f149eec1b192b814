"""Incrementally update features, labels and predictions as slices change."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import DEFAULT_RULES, EXAMPLE_KEY, SLICE_KEY, TradingRules
from strikewise.functions.options import flag_above
from strikewise.operators.advice import Predictor
from strikewise.operators.days import repartition_by_day
from strikewise.operators.features import EXAMPLE_VALUE_COLUMNS
from strikewise.operators.history import (
    DAY_KEY,
    HISTORY_KEY,
    fill_from_daily_context,
    time_split,
)
from strikewise.operators.slices import label_best_bucket, mean_volumes
from strikewise.runtime import join_lookup, run_concurrently, union_all
from strikewise.sources.carry_store import CarryForwardStore
from strikewise.sources.change_table import Reader, add_up
from strikewise.sources.feature_files import COLUMN_TYPES
from strikewise.sources.key_sets import AllKeys, KeySet
from strikewise.sources.mean_index import MeanIndex
from strikewise.sources.slice_store import MarketChange, SliceStore, with_iv_share
from strikewise.sources.versioned_table import (
    VersionedTable,
    differs_in,
    to_signed_rows,
)

VALUE_TYPES = {
    "split": "string",
    **{name: COLUMN_TYPES[name] for name in EXAMPLE_VALUE_COLUMNS},
}
# Tolerance for comparing doubles: relative to the larger magnitude, or absolute if that is below 1.
CHANGE_TOLERANCE = 1e-9


def unscored(rows: DataFrame) -> DataFrame:
    """Add a null `prediction`. Used as the predictor when a store has no models."""
    return rows.withColumn("prediction", F.lit(None).cast("int"))


class ExampleStore:
    """Stores numbered versions of the scored `examples` under `path`, each as its change rows.

    An example changes when its slice changes, when the IV flag threshold crosses its IV share, or
    when the values carried forward into its day change. An update recomputes only the affected
    days and rescores only the examples whose values changed.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: TradingRules = DEFAULT_RULES
    ):
        key_schema = "symbol string, quote_date date, dte double, strategy string"
        value_schema = ", ".join(
            [*map(" ".join, VALUE_TYPES.items()), "prediction int"]
        )
        self._spark, self._rules = spark, rules
        self.slices = SliceStore(spark, f"{path}/slices", rules)
        self._shares = MeanIndex(spark, f"{path}/shares")
        self._carries = CarryForwardStore(spark, f"{path}/carries")
        self.examples = VersionedTable(
            spark, f"{path}/features", key_schema, value_schema
        )

    def update(
        self,
        version: int,
        change: MarketChange,
        macro: DataFrame,
        predict: Predictor = unscored,
        has_new_models: bool = False,
    ) -> DataFrame:
        """Write a version, numbered from 1, and return its change rows.

        New models can change any prediction, so `has_new_models` rescores all examples.
        """

        def compute_changes() -> DataFrame:
            slice_changes = self.slices.update(version, change)
            read_slices = partial(self.slices.totals.read_some, version)
            reflagged_slices, refilled_days = run_concurrently(
                self._spark,
                [
                    partial(self._move_thresholds, version, slice_changes),
                    partial(
                        self._carries.update, version, read_slices, slice_changes, macro
                    ),
                ],
            )
            if version == 1 or has_new_models:
                affected_days = AllKeys()
            else:
                affected_days = KeySet.of(
                    DAY_KEY, slice_changes, reflagged_slices, refilled_days
                )
            paired = self.examples.paired_with(
                version - 1,
                unscored(self._examples(version, read_slices, affected_days)),
                lambda rows: affected_days.pick(with_side(rows)).drop("side"),
            )
            return _rescore_changes(
                paired if has_new_models else paired.filter(differs_in(*VALUE_TYPES)),
                predict,
            )

        return self.examples.write(version, compute_changes)

    def _move_thresholds(self, version: int, slice_changes: DataFrame) -> DataFrame:
        """Record IV share changes and return slices whose previous share a threshold crossed."""
        shares = time_split(with_iv_share(to_signed_rows(slice_changes)), self._rules)

        def compute_totals() -> DataFrame:
            weighted = shares.selectExpr(
                "*", "if(split = 'train', weight, 0) AS counted"
            )
            deltas = add_up(
                weighted.selectExpr(
                    *HISTORY_KEY, "counted * iv_share AS total", "counted"
                ),
                HISTORY_KEY,
            )
            previous_totals = self._shares.totals(version - 1).join(
                deltas, list(HISTORY_KEY), "semi"
            )
            return add_up(
                union_all([deltas, previous_totals.drop("mean")]), HISTORY_KEY
            )

        thresholds = self._shares.move_means(version, compute_totals)
        index_entries = shares.selectExpr(*SLICE_KEY, "iv_share AS value", "weight")
        self._shares.add(version, thresholds, index_entries)
        return self._shares.crossings(version, thresholds)

    def _examples(
        self, version: int, read_slices: Reader, days: KeySet | AllKeys
    ) -> DataFrame:
        thresholds = days.pick(self._shares.totals(version), HISTORY_KEY)
        flagged = (
            join_lookup(with_iv_share(read_slices(days.pick)), thresholds, HISTORY_KEY)
            .withColumn("iv_flag", flag_above(F.col("iv_share"), F.col("mean")))
            .transform(time_split, self._rules)
        )
        # Later versions are merged on read, which already partitions them by day.
        partitioned = repartition_by_day(flagged, DAY_KEY) if version == 1 else flagged
        filled = fill_from_daily_context(
            partitioned, self._carries.read_some(version, days.pick)
        )
        return label_best_bucket(mean_volumes(filled))


def with_side(examples: DataFrame) -> DataFrame:
    """Add the `side` that each row's strategy trades."""
    return examples.withColumn("side", F.substring_index("strategy", "_", -1))


def to_change_feed(changes: DataFrame) -> DataFrame:
    """Label each `change` as `insert`, `update` or `delete`, with new values (null on delete)."""
    change_type = F.when(F.isnull("before"), "insert").when(F.isnull("after"), "delete")
    return changes.select(
        *EXAMPLE_KEY, change_type.otherwise("update").alias("change"), "after.*"
    )


def differs_beyond_tolerance() -> Column:
    """Return whether an example changed by more than floating-point summation error."""

    def is_close(old: str, new: str) -> str:
        abs_diff = f"abs({old} - {new})"
        scale = f"greatest(1, abs({old}), abs({new}))"
        return (
            f"({old} <=> {new} OR ({abs_diff} / {scale} <= {CHANGE_TOLERANCE}) IS TRUE)"
        )

    double_columns = [
        name for name, data_type in VALUE_TYPES.items() if data_type == "double"
    ]
    all_close = " AND ".join(
        is_close(f"before.{name}", f"after.{name}") for name in double_columns
    )
    exact_columns = (name for name in VALUE_TYPES if name not in double_columns)
    return differs_in("prediction", *exact_columns) | ~F.expr(all_close)


def _rescore_changes(changes: DataFrame, predict: Predictor) -> DataFrame:
    """Rescore change rows and drop those that differ only by floating-point summation error."""
    scored = predict(
        changes.select(*changes.columns, *(f"after.{name}" for name in VALUE_TYPES))
    )
    after = F.col("after").withField("prediction", F.col("prediction")).alias("after")
    return scored.select(*EXAMPLE_KEY, "before", after).filter(
        differs_beyond_tolerance()
    )
