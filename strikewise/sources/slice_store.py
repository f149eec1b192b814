"""Slice totals maintained incrementally as the option chain changes."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import BUCKETS, DEFAULT_RULES, SIDES, SLICE_KEY, TradingRules
from strikewise.functions.options import (
    bucket_column,
    by_side,
    explode_literals,
    flag_above,
)
from strikewise.operators.history import HISTORY_KEY
from strikewise.operators.legs import (
    filter_traded,
    add_profit_labels,
    split_legs,
    traded_legs,
)
from strikewise.operators.market import (
    PRICE_KEY,
    get_daily_closes,
    compute_daily_totals,
)
from strikewise.operators.quotes import filter_dated
from strikewise.operators.slices import (
    first_underlying_price,
    outcome_measures,
    slice_totals,
    volume_measures,
)
from strikewise.runtime import (
    Lookup,
    resolve_output_folder,
    run_concurrently,
    union_all,
)
from strikewise.sources.change_table import Reader, add_up
from strikewise.sources.key_sets import AllKeys, KeySet
from strikewise.sources.mean_index import MeanIndex
from strikewise.sources.storage import write_table
from strikewise.sources.versioned_table import VersionedTable

SYMBOL_DAY_KEY = ("symbol", "quote_date")
EXPIRY_KEY = ("symbol", "expire_date")
DAY_TOTALS_SCHEMA = """price double, close_price double,
    c_iv_sum double, p_iv_sum double, c_iv_count bigint, p_iv_count bigint"""
LEG_COUNT_COLUMNS = ("legs", *(bucket_column(bucket, "legs") for bucket in BUCKETS))
WIN_COUNT_COLUMNS = tuple(
    bucket_column(b, wins) for wins in ("long_wins", "short_wins") for b in BUCKETS
)
VOLUME_SUM_COLUMNS = (
    "volume_sum",
    "overall_volume_sum",
    *(bucket_column(b, "volume_sum") for b in BUCKETS),
)
SLICE_TOTALS_SCHEMA = ", ".join(
    [
        *(
            f"{name} bigint"
            for name in (
                *LEG_COUNT_COLUMNS,
                *WIN_COUNT_COLUMNS,
                "open_legs",
                "high_legs",
            )
        ),
        *(f"{name} double" for name in (*VOLUME_SUM_COLUMNS, "underlying_last")),
    ]
)


class MarketChange(NamedTuple):
    """Inputs to an incremental update, including filterable readers for the full tables.

    `touched` holds the `symbol` and `quote_date` of inserted, updated or deleted clean quotes.
    `repriced` holds the `symbol` and `price_date` of closing prices that may have changed. If it
    is omitted, all closing prices are compared with the stored ones.
    """

    quotes: Reader
    earlier_quotes: Reader
    touched: DataFrame
    prices: Reader
    repriced: DataFrame | None = None


class SliceStore:
    """Versioned slice totals under `path`, each computed incrementally from the previous version.

    An update reaggregates the slices of the affected days. Other slices keep their sums and only
    have their counts adjusted: win counts from the quotes of expiries whose settlement price
    changed, and `high_legs` from a range scan of the IV index between the old and new means.
    Each table writes a version only once, so an interrupted update resumes where it stopped.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: TradingRules = DEFAULT_RULES
    ):
        day_key = "quote_date date, symbol string"
        slice_key = "symbol string, side string"
        self._spark, self._rules = spark, rules
        self._days = VersionedTable(spark, f"{path}/days", day_key, DAY_TOTALS_SCHEMA)
        self._ivs = MeanIndex(spark, f"{path}/ivs")
        self.totals = VersionedTable(
            spark,
            f"{path}/totals",
            f"{slice_key}, quote_date date, dte double",
            SLICE_TOTALS_SCHEMA,
        )

    def read(self, version: int) -> DataFrame:
        """Read a version's slices in the format `features.build_features_from_totals` expects."""
        return with_iv_share(self.totals.read(version))

    def update(self, version: int, change: MarketChange) -> DataFrame:
        """Write a version, numbered from 1, and return its change rows."""
        return self.totals.write(version, partial(self._changes, version, change))

    def _changes(self, version: int, change: MarketChange) -> DataFrame:
        touched = (
            AllKeys() if version == 1 else KeySet.of(SYMBOL_DAY_KEY, change.touched)
        )
        touched_quotes = change.quotes(touched.pick)
        touched_quotes = (
            touched_quotes
            if version == 1
            else write_table(touched_quotes, resolve_output_folder(self._spark, None))
        )
        day_changes = self._days.write(
            version,
            partial(self._day_changes, version, change, touched, touched_quotes),
        )
        means = self._ivs.move_means(
            version, partial(self._iv_totals, version, touched)
        )
        iv_entries = _build_iv_index_entries(touched_quotes, 1).union(
            _build_iv_index_entries(change.earlier_quotes(touched.pick), -1)
        )
        tasks = [
            partial(self._ivs.add, version, means, iv_entries),
            partial(self._summed, version, touched_quotes, means),
        ]
        read_previous = partial(self.totals.read_some, version - 1)
        if version == 1:
            return self.totals.paired_with(0, run_concurrently(self._spark, tasks)[1])

        def compute_count_deltas() -> KeySet:
            iv_deltas = self._ivs.crossings(version, means).withColumnRenamed(
                "gained", "high_legs"
            )
            all_deltas = union_all(
                [iv_deltas, self._resettled(change.quotes, day_changes)]
            )
            return KeySet(touched.omit(all_deltas), SLICE_KEY)

        _, recomputed, deltas = run_concurrently(
            self._spark, [*tasks, compute_count_deltas]
        )
        stale = read_previous(deltas.pick)
        updated = recomputed.unionByName(
            add_up(union_all([stale, deltas.table]), SLICE_KEY)
        )
        return self.totals.differences(
            read_previous(touched.pick).unionByName(stale), updated
        )

    def _day_changes(
        self,
        version: int,
        change: MarketChange,
        touched: KeySet | AllKeys,
        touched_quotes: DataFrame,
    ) -> DataFrame:
        def read_closes(days: KeySet | AllKeys) -> DataFrame:
            def filter_prices(prices: DataFrame) -> DataFrame:
                keyed_prices = prices.withColumn("quote_date", F.col("price_date"))
                return days.pick(keyed_prices).drop("quote_date")

            return get_daily_closes(change.prices(filter_prices)).withColumnRenamed(
                "price_date", "quote_date"
            )

        read_previous = partial(self._days.read_some, version - 1)
        if change.repriced is None:
            all_closes = union_all([read_closes(AllKeys()), read_previous()]).filter(
                "close_price IS NOT NULL"
            )
            repriced = (
                all_closes.groupBy(*SYMBOL_DAY_KEY, "close_price")
                .count()
                .filter("count = 1")
            )
        else:
            repriced = change.repriced.select(*PRICE_KEY).toDF(*SYMBOL_DAY_KEY)
        days = (
            touched
            if version == 1
            else KeySet.of(SYMBOL_DAY_KEY, touched.table, repriced)
        )
        old_totals = read_previous(days.pick)
        totals = (
            touched.omit(old_totals)
            .drop("close_price")
            .unionByName(compute_daily_totals(touched_quotes))
        )
        return self._days.differences(
            old_totals, totals.join(read_closes(days), list(SYMBOL_DAY_KEY), "full")
        )

    def _iv_totals(self, version: int, touched: KeySet | AllKeys) -> DataFrame:
        """Reaggregate IV from the daily totals, as subtracting an outlier would lose precision."""
        daily_totals = self._days.read_some(
            version, partial(touched.pick, key=["symbol"])
        )
        grouped = daily_totals.withColumn("side", explode_literals(SIDES)).groupBy(
            *HISTORY_KEY
        )
        return grouped.agg(
            by_side(F.sum("c_iv_sum"), F.sum("p_iv_sum")).alias("total"),
            by_side(F.sum("c_iv_count"), F.sum("p_iv_count")).alias("counted"),
        )

    def _summed(self, version: int, quotes: DataFrame, means: Lookup) -> DataFrame:
        expiry_keys = quotes.select(*EXPIRY_KEY).toDF(*SYMBOL_DAY_KEY)
        expiries = AllKeys() if version == 1 else KeySet.of(SYMBOL_DAY_KEY, expiry_keys)
        settlements = filter_dated(
            self._days.read_some(version, expiries.pick)
        ).selectExpr(
            "symbol",
            "quote_date AS expire_date",
            "coalesce(price, close_price) AS settle_price",
        )
        settled = Lookup(settlements, EXPIRY_KEY).narrowed_to(quotes).join_to(quotes)
        legs = means.join_to(add_profit_labels(traded_legs(settled, self._rules)))
        high_legs = F.sum(flag_above(F.col("iv"), F.col("mean"))).alias("high_legs")
        measures = [
            *volume_measures(),
            first_underlying_price(),
            *outcome_measures(),
            high_legs,
        ]
        return slice_totals(legs, *measures)

    def _resettled(self, quotes: Reader, day_changes: DataFrame) -> DataFrame:
        """Compute per-slice outcome deltas (new minus old) for changed settlement prices."""
        prices = filter_dated(day_changes).selectExpr(
            *("symbol", "quote_date AS expire_date"),
            "coalesce(before.price, before.close_price) AS old_price",
            "coalesce(after.price, after.close_price) AS new_price",
        )
        changed_expiries = KeySet(
            prices.filter("old_price IS DISTINCT FROM new_price"), EXPIRY_KEY
        )
        signed_quotes = (
            changed_expiries.join_to(quotes(changed_expiries.pick), "inner")
            .withColumn("weight", explode_literals((-1, 1)))
            .withColumn("settle_price", F.expr("if(weight < 0, old_price, new_price)"))
        )
        legs = add_profit_labels(traded_legs(signed_quotes, self._rules))
        return slice_totals(legs, *outcome_measures("weight")).drop(*LEG_COUNT_COLUMNS)


def with_iv_share(totals: DataFrame) -> DataFrame:
    """Add `iv_share` to stored slice totals."""
    return totals.withColumn("iv_share", F.col("high_legs") / F.col("legs"))


def _build_iv_index_entries(quotes: DataFrame, weight: int) -> DataFrame:
    legs = filter_traded(split_legs(filter_dated(quotes)))
    return legs.selectExpr(*SLICE_KEY, "iv AS value", f"{weight} AS weight")
