"""Jobs that validate and load vendor CSV files, and merge them into the stored input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import DEFAULT_RULES, TradingRules
from strikewise.operators.deliveries import (
    to_delivery_rows,
    to_initial_load_rows,
    most_recent,
    compute_label_changes,
)
from strikewise.operators.history import forward_fill_daily_indicators
from strikewise.operators.market import PRICE_KEY, get_daily_closes
from strikewise.plans import inputs
from strikewise.runtime import resolve_output_folder, run_concurrently
from strikewise.sources import vendor
from strikewise.sources.merged_inputs import (
    PRICE_COLUMNS,
    MergedChain,
    MergedIndicators,
    MergedPrices,
)
from strikewise.sources.storage import write_table
from strikewise.sources.tables import read_input


def check_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file against its feed's header; count valid and malformed lines."""
    return vendor.check_files(read_input(spark, data_dir, "vendor_files"))


def vendor_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rejected file and malformed line with a reason, for reporting to the vendor."""
    return vendor.rejects(read_input(spark, data_dir, "vendor_files"))


def read_chain_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered option chain files into a typed table, and quarantine the rejects."""
    return _load_feed(spark, data_dir, out_dir, vendor.CHAIN)


def read_price_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered closing prices into a typed table, and quarantine the rejects."""
    return _load_feed(spark, data_dir, out_dir, vendor.PRICES)


def read_macro_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered indicators into a typed table, and quarantine the rejects."""
    return _load_feed(spark, data_dir, out_dir, vendor.MACRO)


def merge_chain_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new days and corrections into the `chain` table, which has one row per quote."""
    chain, files = (
        read_input(spark, data_dir, name) for name in ("option_chain", "vendor_files")
    )
    return MergedChain(chain, files, resolve_output_folder(spark, out_dir)).upsert()


def merge_price_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and restated closes into the `prices` table. Nulls never overwrite a price."""
    prices = inputs.prices(spark, data_dir)
    files = read_input(spark, data_dir, "vendor_files")
    return MergedPrices(prices, files, resolve_output_folder(spark, out_dir)).upsert()


def merge_macro_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered indicators into the `macro` table. Nulls never overwrite a value."""
    macro = inputs.macro(spark, data_dir)
    files = read_input(spark, data_dir, "vendor_files")
    return MergedIndicators(
        macro, files, resolve_output_folder(spark, out_dir)
    ).upsert()


def build_daily_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resample the merged indicators to one row per calendar day, and write `daily_indicators`.

    Monthly and quarterly series are forward-filled, never interpolated. The table can be passed to
    `build_features` as its `macro_path`.
    """
    output_root = resolve_output_folder(spark, out_dir)
    daily_indicators = forward_fill_daily_indicators(
        merge_macro_deliveries(spark, data_dir, output_root)
    )
    return write_table(daily_indicators, f"{output_root}/daily_indicators")


def relabel_after_new_prices(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each example's label and best win rate before and after applying delivered closes."""
    existing = to_initial_load_rows(
        get_daily_closes(inputs.prices(spark, data_dir)), PRICE_COLUMNS
    )
    files = read_input(spark, data_dir, "vendor_files")
    updates = to_delivery_rows(
        vendor.parse_delivered_rows(files, vendor.PRICES), PRICE_COLUMNS
    )
    latest_closes = most_recent(
        existing.unionByName(updates.dropna(subset=PRICE_COLUMNS)), PRICE_KEY
    )
    return compute_label_changes(
        inputs.legs_with_outcomes(spark, data_dir, rules), latest_closes
    )


def _load_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: vendor.Feed
) -> DataFrame:
    output_root = resolve_output_folder(spark, out_dir)
    files = read_input(spark, data_dir, "vendor_files").filter(
        F.col("feed") == feed.name
    )
    valid_rows = vendor.parse_delivered_rows(files, feed).drop("received_at")
    loaded, _ = run_concurrently(
        spark,
        [
            partial(write_table, valid_rows, f"{output_root}/delivered/{feed.name}"),
            partial(
                write_table,
                vendor.rejects(files),
                f"{output_root}/quarantine/{feed.name}",
            ),
        ],
    )
    return loaded
