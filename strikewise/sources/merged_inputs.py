"""Option chain, price and indicator tables, built from an initial load plus vendor upserts."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.domain import INDICATORS
from strikewise.operators.deliveries import (
    LINEAGE_COLUMNS,
    to_delivery_rows,
    to_initial_load_rows,
    most_recent,
    with_merge_action,
)
from strikewise.operators.market import (
    PRICE_KEY,
    get_daily_closes,
    get_daily_indicators,
)
from strikewise.operators.quotes import QUOTE_FIELDS, cast_chain_columns
from strikewise.runtime import materialize, run_concurrently
from strikewise.sources import vendor
from strikewise.sources.change_table import ChangeTable, RowFilter
from strikewise.sources.storage import fingerprint, write_table_once

QUOTE_KEY = ("symbol", "quote_date", "expire_date", "strike")
QUOTE_COLUMNS = tuple(dict.fromkeys(QUOTE_KEY + QUOTE_FIELDS))
PRICE_COLUMNS = (*PRICE_KEY, "close_price")


class MergedInput:
    """Merged table for one feed, stored under `<folder>/<feed>` with one row per `key`.

    Each batch of delivered files is one change. Merges write only the delivered rows, never rewrite
    existing ones, and are idempotent. Invalid rows go to `quarantine/<change>`, and malformed files
    and lines go to `rejects/<change>`, each with a `reason`.
    """

    feed: vendor.Feed
    key: Sequence[str]
    columns: Sequence[str]

    def __init__(self, source: DataFrame, files: DataFrame, folder: str):
        self._spark, self._path = source.sparkSession, f"{folder}/{self.feed.name}"
        self._first_load = self._as_first_load(source)
        self._files = files.filter(F.col("feed") == self.feed.name)
        schema = self._entries(self._first_load).schema
        self._table = ChangeTable(
            self._spark, self._path, schema, self.key, most_recent
        )

    @cached_property
    def delivered(self) -> DataFrame:
        """Typed rows parsed from the valid delivered files."""
        return materialize(
            to_delivery_rows(
                vendor.parse_delivered_rows(self._files, self.feed), self.columns
            )
        )

    def load(self) -> None:
        """Create the table from its source if it does not already exist."""
        required_cols = [name for name in self.key if name in self.columns]
        self._merge(
            "first_load", self._first_load, _missing_field_reason(required_cols)
        )

    def upsert(self) -> DataFrame:
        """Run the initial load if needed, merge the deliveries, and return the stored result."""
        self.load()
        self.merge_deliveries()
        return self.read()

    def merge_deliveries(self) -> None:
        """Merge the delivered files into the loaded table, unless they are already merged."""
        change_id = fingerprint(self._files.select("file_id"))
        get_rejects = partial(vendor.rejects, self._files)
        path = f"{self._path}/rejects/{change_id}"
        run_concurrently(
            self._spark,
            [
                partial(write_table_once, self._spark, get_rejects, path),
                lambda: self._merge(change_id, self.delivered, self._flaw()),
            ],
        )

    def merges(self) -> int:
        """Return the number of merges applied to the table, including the initial load."""
        return self._table.changes()

    def read(self, num_merges: int | None = None) -> DataFrame:
        """Read the table after `num_merges` merges (default: all), with each row's `action`."""
        return self._as_rows(self._table.read(num_merges))

    def read_some(
        self, num_merges: int | None = None, pick: RowFilter | None = None
    ) -> DataFrame:
        """Like `read`, but for a small subset of rows. See `ChangeTable.read_some`."""
        return self._as_rows(self._table.read_some(num_merges, pick))

    def _merge(self, change_id: str, df: DataFrame, reason: Column) -> None:
        get_invalid_rows = partial(
            df.withColumn("reason", reason).where, "reason IS NOT NULL"
        )
        quarantine_path = f"{self._path}/quarantine/{change_id}"
        tasks = [
            partial(
                self._table.merge, change_id, self._entries(df.filter(reason.isNull()))
            ),
            partial(write_table_once, self._spark, get_invalid_rows, quarantine_path),
        ]
        run_concurrently(self._spark, tasks)

    def _as_first_load(self, source: DataFrame) -> DataFrame:
        return to_initial_load_rows(source, self.columns)

    def _flaw(self) -> Column:
        """Return the quarantine reason for a delivered row, or null if the row is valid."""
        return _missing_field_reason(self.key)

    def _entries(self, df: DataFrame) -> DataFrame:
        """Convert rows to the table's storage layout."""
        return df

    def _as_rows(self, entries: DataFrame) -> DataFrame:
        return with_merge_action(entries)


class MergedChain(MergedInput):
    """Option chain with one row per quote. The latest record sets all values, including nulls."""

    # Updates filter on a few quote dates or expiries across all symbols, so sort files by those.
    key = ("quote_date", "expire_date", "symbol", "strike")
    feed, columns = vendor.CHAIN, QUOTE_COLUMNS

    def _as_first_load(self, source: DataFrame) -> DataFrame:
        return to_initial_load_rows(
            cast_chain_columns(source), self.columns, line_no="quote_id"
        )


class MergedPrices(MergedInput):
    """Closing prices with one row per symbol and day. A null never overwrites a price."""

    feed, key, columns = vendor.PRICES, PRICE_KEY, PRICE_COLUMNS

    def _as_first_load(self, source: DataFrame) -> DataFrame:
        return super()._as_first_load(get_daily_closes(source))

    def _flaw(self) -> Column:
        return _missing_field_reason(self.columns)


class MergedIndicators(MergedInput):
    """Macro indicators with one row per day, stored unpivoted so each is upserted independently."""

    feed, key, columns = (
        vendor.MACRO,
        ("macro_date", "indicator"),
        ("macro_date", *INDICATORS),
    )

    def _as_rows(self, entries: DataFrame) -> DataFrame:
        values = (
            F.max(F.when(F.col("indicator") == name, F.col("value"))).alias(name)
            for name in INDICATORS
        )
        lineage = (F.max(name).alias(name) for name in ("file_id", "in_first_load"))
        return with_merge_action(entries.groupBy("macro_date").agg(*values, *lineage))

    def _as_first_load(self, source: DataFrame) -> DataFrame:
        return super()._as_first_load(get_daily_indicators(source))

    def _flaw(self) -> Column:
        all_null = F.coalesce(*INDICATORS).isNull()
        return F.coalesce(
            _missing_field_reason(["macro_date"]), F.when(all_null, "no_value")
        )

    def _entries(self, df: DataFrame) -> DataFrame:
        id_cols = ["macro_date", *LINEAGE_COLUMNS, "in_first_load"]
        unpivoted = df.unpivot(id_cols, list(INDICATORS), "indicator", "value")
        return unpivoted.filter("value IS NOT NULL OR in_first_load")


def _missing_field_reason(required_cols: Sequence[str]) -> Column:
    return F.coalesce(*(F.when(F.isnull(name), f"no_{name}") for name in required_cols))
