"""Incremental settlement of legs as expiry prices arrive on the quote or price stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strikewise.domain import BUCKET_KEY, DEFAULT_RULES, TradingRules
from strikewise.functions.options import format_month, symbol_shard
from strikewise.functions.parsing import finite_or_null
from strikewise.operators.legs import add_profit_labels, traded_legs
from strikewise.operators.market import PRICE_KEY
from strikewise.operators.quotes import clean_quotes, filter_dated
from strikewise.runtime import (
    Lookup,
    build_isin_filter,
    materialize,
    resolve_output_folder,
    run_concurrently,
    union_all,
)
from strikewise.sources.change_table import ChangeTable, add_up
from strikewise.sources.storage import append_batch, read_batches
from strikewise.sources.tables import empty_input
from strikewise.streaming.replay import Replay, backfill

SOURCES = ("option_chain", "underlying_prices")
SYMBOL_SHARDS = 256
BUCKET_SCHEMA = """
    symbol string, side string, quote_date date, dte double, moneyness string,
    legs bigint, open_legs bigint, long_wins bigint, short_wins bigint"""


class BucketSettlement:
    """Incrementally maintains the counts of open and winning legs per bucket.

    State is stored in three tables: `legs` (partitioned by expiry month), `days` (daily price
    aggregates) and `buckets`. When a batch changes a day's price, legs expiring on that day are
    retracted at the old price and re-added at the new one. Settled legs are retained because late
    quotes can change a price again, but a batch reads only the affected dates and symbol shards.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: TradingRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._rules = rules
        self._legs_path = f"{folder}/legs"
        empty_batch = union_all(empty_input(spark, table) for table in SOURCES)
        day_schema = self._price_news(empty_batch).schema
        self._days = ChangeTable(
            spark, f"{folder}/days", day_schema, PRICE_KEY, _aggregate_daily_prices
        )
        bucket_schema = StructType.fromDDL(BUCKET_SCHEMA)
        self._buckets = ChangeTable(
            spark, f"{folder}/buckets", bucket_schema, BUCKET_KEY, add_up
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch from the union of the quote and price streams."""
        change_id = f"batch-{batch_id}"
        new_legs, price_updates = run_concurrently(
            self._spark,
            [
                lambda: append_batch(
                    self._legs(batch_df), self._legs_path, batch_id, ["month"]
                ),
                lambda: materialize(self._price_news(batch_df)),
            ],
        )
        # Merge the buckets first, because retractions need the prices from before this batch.
        if not self._buckets.is_applied(change_id):
            self._buckets.merge(
                change_id, self._bookings(new_legs, price_updates, batch_id)
            )
        self._days.merge(change_id, price_updates)

    def read(self) -> DataFrame:
        """Return the leg count, open leg count and win rates for each bucket."""
        rates = (
            "long_wins / legs AS long_win_rate",
            "short_wins / legs AS short_win_rate",
        )
        return self._buckets.read().selectExpr(*BUCKET_KEY, "legs", "open_legs", *rates)

    def _legs(self, batch_df: DataFrame) -> DataFrame:
        legs = filter_dated(
            traded_legs(clean_quotes(batch_df, self._rules), self._rules)
        )
        month = format_month(F.col("expire_date")).alias("month")
        shard = symbol_shard(SYMBOL_SHARDS)
        projected = legs.select(
            *BUCKET_KEY, "expire_date", "strike", "premium", shard, month
        )
        return projected.hint("rebalance", "month").sortWithinPartitions(
            "month", "expire_date", "shard"
        )

    def _price_news(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch's quoted and closing prices by symbol and date."""
        quoted = clean_quotes(batch_df, self._rules).selectExpr(
            "symbol",
            "quote_date AS price_date",
            "underlying_last AS price_sum",
            "1 AS price_count",
        )
        closes = batch_df.select(
            *PRICE_KEY, finite_or_null(F.col("close_price")).alias("close_price")
        )
        return _aggregate_daily_prices(
            union_all([quoted.dropna(), closes.dropna()]), PRICE_KEY
        )

    def _bookings(
        self, new_legs: DataFrame, price_updates: DataFrame, batch_id: int
    ) -> DataFrame:
        """Compute this batch's signed deltas to each bucket's counts."""
        affected_dates = union_all(
            [price_updates, new_legs.selectExpr("expire_date AS price_date")]
        )
        stored_prices = self._days.read().filter(
            build_isin_filter(affected_dates, "price_date")
        )
        prices = Lookup(
            union_all(
                [stored_prices.withColumn("was_known", F.lit(True)), price_updates]
            )
            .groupBy("symbol", F.col("price_date").alias("expire_date"))
            .agg(
                _settle_price("was_known").alias("before"),
                _settle_price("true").alias("after"),
            ),
            ["symbol", "expire_date"],
        )
        price_changed = ~F.col("before").eqNullSafe(F.col("after"))
        is_new = F.isnull("batch_id")
        stored_legs = self._expiring_on(
            prices.table.filter(price_changed), new_legs.schema
        )
        signed_legs = (
            prices.join_to(
                union_all([new_legs, stored_legs.filter(F.col("batch_id") < batch_id)])
            )
            .filter(is_new | price_changed)
            .selectExpr("*", "stack(2, 1, after, -1, before) AS (sign, settle_price)")
            .filter((F.col("sign") == 1) | ~is_new)
        )
        sign = F.col("sign")
        return (
            add_profit_labels(signed_legs)
            .groupBy(*BUCKET_KEY)
            .agg(
                F.sum(sign).alias("legs"),
                F.sum(sign * F.isnull("settle_price").cast("int")).alias("open_legs"),
                F.sum(sign * F.col("long_win")).alias("long_wins"),
                F.sum(sign * F.col("short_win")).alias("short_wins"),
            )
            .filter("legs != 0 OR open_legs != 0 OR long_wins != 0 OR short_wins != 0")
        )

    def _expiring_on(self, days: DataFrame, schema: StructType) -> DataFrame:
        """Read stored legs for these dates and shards, using partition pruning and data skipping."""
        month = format_month(F.col("expire_date")).alias("month")
        pruning_keys = days.select(month, "expire_date", symbol_shard(SYMBOL_SHARDS))
        stored_legs = read_batches(self._spark, self._legs_path, schema)
        return stored_legs.filter(
            build_isin_filter(pruning_keys, *pruning_keys.columns)
        )


def _aggregate_daily_prices(prices: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum quoted prices and counts per key. Same-day closes are duplicates, so keep only one."""
    return prices.groupBy(*key).agg(
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
        F.max("close_price").alias("close_price"),
    )


def _settle_price(condition: str) -> Column:
    """Return the mean quoted price over rows matching `condition`, falling back to the close."""
    filter_clause = f"FILTER (WHERE {condition})"
    mean_quoted_price = (
        f"sum(price_sum) {filter_clause} / sum(price_count) {filter_clause}"
    )
    return F.expr(f"coalesce({mean_quoted_price}, max(close_price) {filter_clause})")


def stream_settle_buckets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Stream quotes and closing prices into a table of win rates per bucket."""
    folder = f"{resolve_output_folder(spark, out_dir)}/settle_buckets"
    job = BucketSettlement(spark, folder, rules)
    backfill(
        [Replay(spark, data_dir, table, folder) for table in SOURCES],
        job.process,
        folder,
    )
    return job.read()
