"""A keyed Parquet table with exactly-once merges whose cost scales with the size of the change."""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strikewise.runtime import fits_broadcast
from strikewise.sources.storage import (
    list_names,
    read_marker,
    write_marker,
    write_table,
)

# Reduces rows to one per key. Must be commutative and associative.
MergeFn = Callable[[DataFrame, Sequence[str]], DataFrame]
# Filters a table's rows using only the key columns.
RowFilter = Callable[[DataFrame], DataFrame]
# Reads a table with a `RowFilter` applied. For a plain DataFrame, this is its `transform` method.
Reader = Callable[[RowFilter], DataFrame]
FAN_IN = 8
# Key filters skip whole Parquet pages, so this is the smallest unit read from a file.
PAGE_ROWS = 2_000


class ChangeTable:
    """A single-writer, merge-on-read table stored under `path`. Keys are never null.

    Each change is appended as a separate part and committed by a `log` entry listing the active
    parts, so readers never see a partial change. Reads merge the active parts, and key filters are
    pushed down to the files, which are sorted by key. Whenever `FAN_IN` parts hold the same number
    of changes they are compacted into one, which keeps write amplification logarithmic. Nothing is
    ever deleted, so the table can be read as of any version (the number of changes merged).

    Rows with the same `cluster_by` values are written to as few files as their size allows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold: MergeFn,
        cluster_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key
        self._fold = fold
        self._cluster_by = cluster_by

    def read(self, version: int | None = None) -> DataFrame:
        """Return one row per key as of `version`, which defaults to the latest."""
        return self._folded(self._parts_in_force(version))

    def read_some(
        self, version: int | None = None, pick: RowFilter | None = None
    ) -> DataFrame:
        """Read a small subset, merging only the rows that pass `pick` and later key filters."""
        parts = self._parts_in_force(version)
        rows = pick(self._rows(parts)) if pick else self._rows(parts)
        return (
            self._fold(rows, self._key).select(rows.columns) if len(parts) > 1 else rows
        )

    def read_unfolded(self, version: int | None = None) -> DataFrame:
        """Return the unmerged rows of all active parts, for callers that do their own merge."""
        return self._rows(self._parts_in_force(version))

    def read_change(self, version: int) -> DataFrame:
        """Return the rows of the single change that produced `version`, numbered from 1."""
        return self._rows([(version, version)])

    def changes(self) -> int:
        """Return the number of changes merged so far."""
        return max((last for _, last in self._parts_in_force()), default=0)

    def is_applied(self, change_id: str) -> bool:
        """Return whether a change has been committed."""
        entry_names = (
            name for name in self._log() if name.partition("_")[2] == change_id
        )
        return any(self._entry(name) for name in entry_names)

    def merge(self, change_id: str, changes: DataFrame, fold: bool = True) -> None:
        """Merge `changes` unless `change_id` was already applied. `fold=False` writes them as is."""
        if self.is_applied(change_id):
            return
        parts = self._parts_in_force()
        version = parts[-1][1] + 1 if parts else 1
        rows = self._fold(changes, self._key) if fold else changes
        parts.append(self._write(rows, version, version))
        while (
            len(parts) >= FAN_IN
            and len({last - first for first, last in parts[-FAN_IN:]}) == 1
        ):
            to_compact = parts[-FAN_IN:]
            parts[-FAN_IN:] = [
                self._write(self._folded(to_compact), to_compact[0][0], version)
            ]
        write_marker(
            self._spark, f"{self._path}/log/{version:012}_{change_id}", parts=parts
        )

    def _log(self) -> list[str]:
        return sorted(list_names(self._spark, f"{self._path}/log"), reverse=True)

    def _entry(self, name: str) -> dict | None:
        return read_marker(self._spark, f"{self._path}/log/{name}")

    def _parts_in_force(self, version: int | None = None) -> list[Sequence[int]]:
        """Return the active parts, each as the first and last version it covers."""
        entry_names = (
            n
            for n in self._log()
            if version is None or int(n.partition("_")[0]) <= version
        )
        return next(filter(None, map(self._entry, entry_names)), {"parts": []})["parts"]

    def _folder(self, first_version: int, last_version: int) -> str:
        return f"{self._path}/parts/{first_version}-{last_version}"

    def _rows(self, parts: Sequence[Sequence[int]]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder(*p) for p in parts)
        )

    def _folded(self, parts: Sequence[Sequence[int]]) -> DataFrame:
        base = self._rows(parts[:1])
        deltas = self._rows(parts[1:])
        if len(parts) <= 1:
            return base
        # If the changed keys are too large to broadcast, try key prefixes: days, then underlyings.
        key_prefixes = (
            deltas.select(*self._key[:-n]).distinct() for n in range(1, len(self._key))
        )
        changed_keys = next(
            filter(fits_broadcast, chain([deltas.select(*self._key)], key_prefixes)),
            None,
        )
        if changed_keys is None:
            return self._fold(base.union(deltas), self._key).select(base.columns)
        # The base part holds the most changes, so avoid shuffling its unaffected rows.
        unaffected, affected = (
            base.join(F.broadcast(changed_keys), changed_keys.columns, how)
            for how in ("anti", "semi")
        )
        merged = self._fold(affected.unionByName(deltas), self._key)
        return unaffected.unionByName(merged).select(base.columns)

    def _write(
        self, rows: DataFrame, first_version: int, last_version: int
    ) -> tuple[int, int]:
        typed = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )
        clustered = (
            typed.hint("rebalance", *self._cluster_by) if self._cluster_by else typed
        )
        sorted_rows = clustered.sortWithinPartitions(*self._key)
        write_table(
            sorted_rows, self._folder(first_version, last_version), page_rows=PAGE_ROWS
        )
        return first_version, last_version


def add_up(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge rows by summing every non-key column per key."""
    sums = (F.sum(name).alias(name) for name in rows.columns if name not in key)
    return rows.groupBy(*key).agg(*sums)
