"""A keyed, versioned table that stores each version as change data capture (CDC) rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strikewise.operators.days import repartition_by_day
from strikewise.sources.change_table import ChangeTable, RowFilter

HAS_IMAGE = "before IS NOT NULL OR after IS NOT NULL"


class VersionedTable:
    """A table whose versions are each written once, in order. Version 0 is empty.

    A *change row* holds the key, plus `before` and `after` structs of the other columns. `before`
    is null for inserts and `after` is null for deletes. `key` and `value_schema` are DDL strings;
    files are sorted by the key columns in the order given.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, value_schema: str):
        image_schema = f"before struct<{value_schema}>, after struct<{value_schema}>"
        schema = StructType.fromDDL(f"{key}, {image_schema}, version int")
        self._key = schema.names[:-3]
        self._values = schema["after"].dataType
        self._table = ChangeTable(spark, path, schema, self._key, _compute_net_changes)

    def read(self, version: int) -> DataFrame:
        """Read the full snapshot at a version."""
        return self._rows_after(self._table.read(version))

    def read_some(self, version: int, pick: RowFilter | None = None) -> DataFrame:
        """Read a small subset of a version, as in `ChangeTable`, but allowing nulls in keys."""
        return self._rows_after(self._table.read_some(version, pick))

    def changes(self, version: int) -> DataFrame:
        """Return the change rows from the previous version to `version`."""
        return self._table.read_change(version).drop("version")

    def has(self, version: int) -> bool:
        """Return whether a version has been fully written."""
        return self._table.changes() >= version

    def write(self, version: int, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and write a version unless it exists. Return its stored change rows, one per key."""
        latest_version = self._table.changes()
        if latest_version < version - 1:
            raise ValueError(
                f"Version {version} cannot follow version {latest_version}"
            )
        if latest_version < version:
            changes = build().withColumn("version", F.lit(version))
            self._table.merge(f"version-{version}", changes, fold=False)
        return self.changes(version)

    def paired(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return a change row for every key in `old` or `new`, including unchanged rows."""
        return self._paired(self._images(old, 0), new, 1)

    def paired_with(
        self, version: int, new: DataFrame, pick: RowFilter | None = None
    ) -> DataFrame:
        """Pair a version's rows, filtered by `pick` if given, with `new` in at most one shuffle."""
        if version == 0:
            null_before = F.lit(None).cast(self._values).alias("before")
            # Make `after` nullable without changing its value, so all versions share a file schema.
            nullable_after = F.array_max(F.array("after")).alias("after")
            return self._images(new, 1).select(*self._key, null_before, nullable_after)
        stored = self._table.read_unfolded(version).drop("before")
        return self._paired(pick(stored) if pick else stored, new, version + 1)

    def beside_previous(self, version: int) -> DataFrame:
        """Pair a version with the previous one, as in `paired`. Version 1 is paired with itself."""
        latest = self._last_two(self._table.read_unfolded(version).drop("before"))
        before = f"if(version = {version} AND version > 1, before, after) AS before"
        return latest.selectExpr(*self._key, before, "after").filter(HAS_IMAGE)

    def differences(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the change rows needed to replace the stored rows `old` with `new`."""
        return self.paired(old, new).filter("before IS DISTINCT FROM after")

    def _images(self, df: DataFrame, version: int) -> DataFrame:
        image = f"CAST(struct({', '.join(self._values.names)}) AS {self._values.simpleString()})"
        return df.selectExpr(*self._key, f"{image} AS after", f"{version} AS version")

    def _paired(self, old_images: DataFrame, new: DataFrame, version: int) -> DataFrame:
        latest = self._last_two(old_images.unionByName(self._images(new, version)))
        before = f"if(version = {version}, before, after) AS before"
        after = f"if(version = {version}, after, NULL) AS after"
        return latest.selectExpr(*self._key, before, after).filter(HAS_IMAGE)

    def _last_two(self, images: DataFrame) -> DataFrame:
        """Return the latest row image per key, with the previous image as `before`."""
        return _get_latest_changes(
            images, self._key, F.lead("after").over(_newest_first(self._key))
        )

    def _rows_after(self, changes: DataFrame) -> DataFrame:
        return changes.filter("after IS NOT NULL").select(*self._key, "after.*")


def differs_in(*columns: str) -> Column:
    """Return a predicate matching inserts, deletes, and updates to any of `columns`."""
    update_conditions = (
        f"before.{name} IS DISTINCT FROM after.{name}" for name in columns
    )
    return F.expr(" OR ".join(["before IS NULL", "after IS NULL", *update_conditions]))


def to_signed_rows(changes: DataFrame) -> DataFrame:
    """Expand change rows into before images with `weight` -1 and after images with `weight` 1."""
    images = "inline(array((before AS image, -1L AS weight), (after AS image, 1L AS weight)))"
    key = [name for name in changes.columns if name not in ("before", "after")]
    signed = changes.selectExpr(*key, images).filter("image IS NOT NULL")
    return signed.select(*key, "image.*", "weight")


def _compute_net_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    full_window = _newest_first(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _get_latest_changes(changes, key, F.last("before").over(full_window))


def _newest_first(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy(F.desc("version"))


def _get_latest_changes(
    changes: DataFrame, key: Sequence[str], before: Column
) -> DataFrame:
    # A window sorts these wide rows once. A struct aggregate would sort before and after a shuffle.
    recency = F.row_number().over(_newest_first(key)).alias("recency")
    repartitioned = repartition_by_day(changes, key)
    ranked = repartitioned.select(
        *key, before.alias("before"), "after", "version", recency
    )
    return ranked.filter("recency = 1").drop("recency")
