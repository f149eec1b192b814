"""Key sets that restrict an incremental update to the rows it needs from the stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.runtime import Lookup, get_broadcast_limit, union_all

# Key sets are reused often, so pack them into bitmaps above this fraction of the broadcast limit.
PACKING_SHARE = 1 / 16


class KeySet(Lookup):
    """A `Lookup` that filters rows by key, using null-safe equality for dates.

    The distinct dates (bounded by the calendar) and the symbol range are pushed down to the scan
    to skip files and pages that contain none of the keys. A join then does the exact match.
    Large sets pack their dates into bitmaps, 64 days per row, so they can still be broadcast.
    """

    def __init__(self, table: DataFrame, key: Sequence[str], **measures: Column):
        self._dates = [
            name for name, dtype in table.dtypes if name in key and dtype == "date"
        ]
        for name in self._dates:
            measures[name] = F.expr(
                f"collect_set(coalesce(string(unix_date({name})), 'NULL'))"
            )
        if "symbol" in key:
            measures["symbol"] = F.expr("array(hex(min(symbol)), hex(max(symbol)))")
        super().__init__(table, key, **measures)
        self._packed: dict[tuple[str, ...], Lookup] = {}

    @classmethod
    def of(cls, key: Sequence[str], *dfs: DataFrame) -> "KeySet":
        """Build a key set from the distinct keys across the given DataFrames."""
        return cls(union_all(df.select(*key) for df in dfs).distinct(), key)

    def pick(self, df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
        """Return rows that match the set on the full key, or on the subset of columns in `key`."""
        if self.is_empty():
            return df.limit(0)
        key = key or self._on
        return self._match(df.filter(self._scan_filter(key)), key, "semi")

    def omit(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set."""
        return df if self.is_empty() else self._match(df, self._on, "anti")

    def _match(self, df: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        if (
            0
            < PACKING_SHARE * get_broadcast_limit(df.sparkSession)
            < self.measures["bytes"]
        ):
            bitmaps, join_condition = self._packed_by(tuple(key))
            if bitmaps._is_small:
                return df.join(F.broadcast(bitmaps.table), join_condition, how)
        key_expr = f"struct({', '.join(key)}) AS whole_key"
        keyed_df = df.selectExpr("*", key_expr)
        keys = self.table.selectExpr(key_expr)
        return self._join(keyed_df, keys, ["whole_key"], how).drop("whole_key")

    def _packed_by(self, key: tuple[str, ...]) -> tuple[Lookup, Column]:
        """Return the keys packed into one bitmap per 64-day bucket, and the join condition."""
        date_col = next((name for name in key if name in self._dates), None)
        epoch_day = f"unix_date({date_col})" if date_col else "0"
        fields = [
            *(name for name in key if name != date_col),
            f"shiftright({epoch_day}, 6) AS stretch",
        ]
        bucket = F.expr(f"struct({', '.join(fields)})")
        mask = F.expr(f"shiftleft(1L, coalesce({epoch_day} & 63, 0))")
        if key not in self._packed:
            bitmaps = self.table.groupBy(bucket.alias("stretch")).agg(
                F.bit_or(mask).alias("day_bits")
            )
            self._packed[key] = Lookup(bitmaps, ["stretch"])
        has_date = F.col("day_bits").bitwiseAND(mask) != 0
        return self._packed[key], (bucket == F.col("stretch")) & has_date

    def _scan_filter(self, key: Sequence[str]) -> str:
        predicates = ["true"]
        if "symbol" in key:
            min_hex, max_hex = self.measures["symbol"]
            predicates.append(
                f"symbol >= string(X'{min_hex}') AND symbol <= string(X'{max_hex}')"
            )
        for name in set(self._dates) & set(key):
            days = set(self.measures[name])
            in_list = ", ".join(
                f"date_from_unix_date({day})" for day in sorted(days - {"NULL"})
            )
            in_clause = f"{name} IN ({in_list})" if in_list else "false"
            predicates.append(
                f"({in_clause} OR {name} IS NULL)" if "NULL" in days else in_clause
            )
        return " AND ".join(predicates)


class AllKeys:
    """A `KeySet` substitute that matches every key, used for the initial load."""

    def pick(self, df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
        """Return all rows."""
        return df

    def omit(self, df: DataFrame) -> DataFrame:
        """Return an empty DataFrame with the same schema."""
        return df.limit(0)


def get_symbol_keys(df: DataFrame) -> KeySet:
    """Return the distinct non-null symbols in `df` as a key set."""
    return KeySet.of(["symbol"], df.filter("symbol IS NOT NULL"))
