"""Partition documents into size-balanced shards, using a k-d tree to colocate similar documents.

The tree is built one level at a time, and its leaves are the shards. Each node is split along its
widest metadata dimension at the byte-weighted median. Medians are computed exactly by refining
pre-aggregated histograms, so building the tree shuffles no documents. The module uses only the
DataFrame API.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from strikewise.operators.ordered import preceding_rows_window, add_running_totals
from strikewise.runtime import materialize, materialize_with_metrics

DIMENSIONS = ("lang", "source", "n_chars")
# Caps the node count, and with it the broadcast tables, which all have one small row per node.
MAX_SHARDS = 2**20
# Histogram bins per node. Affects the number of passes needed to find a median, not its value.
BINS = 2**14
# Sort key along an axis: the coordinate (`place`), then a hash tie-breaker (`lot`).
POSITION = ("place", "lot")
# Slots are numbered in blocks of at most about this size, so that no task holds a whole shard.
BLOCK_BYTES, FEWEST_BLOCKS = 32 * 1024 * 1024, 64


def stored_bytes(text_col: str = "text") -> Column:
    """Return a text's stored size in bytes: its UTF-8 length (0 if null) plus a separator."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as one DataFrame of splits per level.

    Each node is keyed by the first `shard` in its subtree. A split routes rows to `right_shard` if
    their position along its `dimension` is greater than or equal to its `cut`.
    """

    dimensions: tuple[str, ...]
    shards: int
    total_bytes: int
    levels: tuple[DataFrame, ...]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add each row's `shard` and its 0-based `slot`, in a deterministic pseudorandom order."""
        points = _to_root_points(docs, self.dimensions, F.struct("*").alias("row"))
        for splits in self.levels:
            points = _route_to_children(points, splits)
        block_count = max(
            FEWEST_BLOCKS, math.ceil(self.total_bytes / self.shards / BLOCK_BYTES)
        )
        bucketed = points.select(
            "row", "shard", "tie", F.pmod("tie", F.lit(block_count)).alias("block")
        )
        # Duplicates share a `tie` hash. Rehash with the row number so they do not sort together.
        row_number = F.row_number().over(
            Window.partitionBy("shard", "block").orderBy("tie")
        )
        rehashed = bucketed.withColumn("draw", F.xxhash64("tie", row_number))
        numbered = add_running_totals(
            rehashed, ["shard"], ["block"], ["draw"], {"rows": F.lit(1)}
        )
        input_cols = [
            name for name in docs.columns if name.lower() not in ("shard", "slot")
        ]
        slot = F.col("rows_before").alias("slot")
        return numbered.select(
            *(F.col("row")[name].alias(name) for name in input_cols), "shard", slot
        )


def shard_documents(
    docs: DataFrame,
    target_bytes: float = 2**30,
    min_shards: int = 1,
    dimensions: Sequence[str] = DIMENSIONS,
    size: Column | None = None,
) -> DataFrame:
    """Add `shard` and `slot` to every row, replacing any existing columns with those names.

    Nodes are split until they reach `target_bytes` and there are at least `min_shards` leaves.
    A shard's size deviates from the mean by less than the largest document. `size` defaults to
    `stored_bytes`. Skewed values are split by a hash of `doc_id`. Rows with the same id and
    dimensions, including nulls, go to the same shard and get distinct slots. Some shards may be
    empty if documents are too few or too large. Empty input returns an empty DataFrame. `docs` is
    read three times.
    """
    return build_kd_tree(docs, target_bytes, min_shards, dimensions, size).assign(docs)


def build_kd_tree(
    docs: DataFrame,
    target_bytes: float = 2**30,
    min_shards: int = 1,
    dimensions: Sequence[str] = DIMENSIONS,
    size: Column | None = None,
) -> KdTree:
    """Build the tree used by `shard_documents`. It can be reused to assign new documents."""
    weight = F.greatest(
        (stored_bytes() if size is None else size).cast("long"), F.lit(1)
    )
    points = materialize(_to_root_points(docs, dimensions, weight.alias("bytes")))
    root = points.agg(*_extent_aggregates(len(dimensions))).first()
    total_bytes = root["bytes"] or 0
    shard_count = max(math.ceil(total_bytes / target_bytes), min_shards)
    if not 1 <= shard_count <= MAX_SHARDS:
        raise ValueError(
            f"Between 1 and {MAX_SHARDS} shards are possible, not {shard_count}"
        )

    root_widths = [
        (high or 0.0) - (low or 0.0) for low, high in zip(root.lows, root.highs)
    ]
    levels = []
    for _ in range((shard_count - 1).bit_length()):
        axes = materialize(
            _widest_axes(points, shard_count, root_widths).repartition(1)
        )
        # Materialize once per level to avoid rerouting the points from the root on every pass.
        with_position = points.join(F.broadcast(axes), "shard").withColumn(
            "position", _position()
        )
        projected = materialize(with_position.select(*points.columns, "position.*"))
        levels.append(_weighted_medians(projected, axes))
        points = _route_to_children(projected.select(*points.columns), levels[-1])
    return KdTree(tuple(dimensions), shard_count, total_bytes, tuple(levels))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard as one Parquet file sorted by slot. `path` must not already exist."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _to_root_points(
    docs: DataFrame, dimensions: Sequence[str], payload: Column
) -> DataFrame:
    """Convert documents to points assigned to the root node.

    `shard_end` is the exclusive end of the node's shard range, or null for the rightmost node.
    """
    tie_breaker = F.xxhash64("doc_id", *dimensions)
    return docs.select(
        payload,
        F.array(*(_coordinate(docs, name) for name in dimensions)).alias("coordinates"),
        tie_breaker.alias("tie"),
        # Always 0. A literal would be constant-folded, leaving the root join without a join key.
        F.pmod(tie_breaker, F.lit(1)).cast("int").alias("shard"),
        F.lit(None).cast("int").alias("shard_end"),
    )


def _coordinate(docs: DataFrame, name: str) -> Column:
    """Convert a column to a double coordinate.

    Numeric and temporal values are cast and other types are hashed. NaN and numbers with a
    magnitude of 1e300 or more become null.
    """
    data_type = docs.schema[name].dataType
    value = F.col(name)
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return F.when(F.abs(value.cast("double")) < 1e300, value.cast("double"))
    return F.xxhash64(value).cast("double")


def _extent_aggregates(dimension_count: int) -> list[Column]:
    """Return aggregate expressions for a node's total bytes and bounding box."""
    coordinates = [F.col("coordinates")[i] for i in range(dimension_count)]
    return [
        F.sum("bytes").alias("bytes"),
        F.array(*map(F.min, coordinates)).alias("lows"),
        F.array(*map(F.max, coordinates)).alias("highs"),
    ]


def _widest_axes(
    points: DataFrame, shard_count: int, root_widths: Sequence[float]
) -> DataFrame:
    """Return each internal node's split axis and the target bytes (`wanted`) of its left child."""
    leaf_count = F.coalesce(F.max("shard_end"), F.lit(shard_count)) - F.col("shard")
    nodes = points.groupBy("shard").agg(
        *_extent_aggregates(len(root_widths)), leaf_count.alias("leaves")
    )
    lows, highs = F.col("lows"), F.col("highs")
    ratios = (
        F.try_divide(highs[i] - lows[i], F.lit(width))
        for i, width in enumerate(root_widths)
    )
    widths = F.array(*(F.coalesce(ratio, F.lit(0.0)) for ratio in ratios))
    widest_axis = (F.array_position(widths, F.array_max(widths)) - 1).cast("int")
    left_leaf_count = F.shiftright("leaves", 1)
    return nodes.filter("leaves > 1").select(
        "shard",
        widest_axis.alias("dimension"),
        F.get(lows, widest_axis).alias("low"),
        F.get(highs, widest_axis).alias("high"),
        (F.col("shard") + left_leaf_count).alias("right_shard"),
        (left_leaf_count / F.col("leaves") * F.col("bytes")).alias("wanted"),
    )


def _position() -> Column:
    """Return a row's `POSITION` along its node's split axis. Null coordinates sort first."""
    coordinate = F.coalesce(F.get("coordinates", F.col("dimension")), F.lit(-math.inf))
    return F.struct(
        coordinate.alias("place"), F.shiftrightunsigned("tie", 11).alias("lot")
    )


def _weighted_medians(points: DataFrame, axes: DataFrame) -> DataFrame:
    """Compute each node's split point (`cut`) as the byte-weighted median along its axis.

    Each pass bins a node's candidates by `place`, or by `lot` once they all have the same `place`.
    The min and max of the median's bin bound the next pass's candidates, so an outlier costs one
    extra pass. Iteration stops when every node has narrowed to a single position.
    """

    def build_bin_sql(value: str, low: str, high: str) -> str:
        return f"floor(try_divide({value} - {low}, {high} - {low}) * {BINS - 1})"

    coordinate_bin_sql = (
        f"if(low < high, {build_bin_sql('greatest(place, low)', 'low', 'high')}, NULL)"
    )
    bin_sql = f"coalesce({coordinate_bin_sql}, {build_bin_sql('lot', 'low_lot', 'high_lot')}, 0)"
    bin_idx = F.expr(f"{bin_sql} - if(place < low, {BINS}, 0) AS bin")
    positions = points.select("shard", "bytes", *POSITION)
    ranges = axes.selectExpr("*", "0L AS low_lot", f"{2**53}L AS high_lot")
    candidates = positions.join(F.broadcast(ranges), "shard")
    metrics = {"is_open": True}
    while metrics["is_open"]:
        bins = candidates.groupBy("shard", bin_idx).agg(
            *(F.min("place").alias("low"), F.max("place").alias("high")),
            *(F.min("lot").alias("low_lot"), F.max("lot").alias("high_lot")),
            *(
                F.max(name).alias(name)
                for name in ("dimension", "right_shard", "wanted")
            ),
            F.sum("bytes").alias("bin_bytes"),
        )
        bytes_before = F.coalesce(
            F.sum("bin_bytes").over(preceding_rows_window(["shard"], ["bin"])), F.lit(0)
        )
        medians = bins.withColumn("wanted", F.col("wanted") - bytes_before).drop("bin")
        ranges, metrics = materialize_with_metrics(
            medians.filter("wanted >= 0 AND wanted < bin_bytes").repartition(1),
            is_open=F.expr("bool_or(low < high OR low_lot < high_lot)"),
        )
        candidates = positions.join(F.broadcast(ranges), "shard").filter(
            "place >= low AND place <= high AND lot >= low_lot AND lot <= high_lot"
        )
    # Assign the median row to the side that minimizes the size imbalance.
    split_sql = (
        "struct(low AS place, low_lot + bigint(2 * wanted >= bin_bytes) AS lot) AS cut"
    )
    return ranges.selectExpr("shard", "dimension", "right_shard", split_sql)


def _route_to_children(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Route each row to its child node. Rows already in a leaf are unchanged."""
    goes_right = _position() >= F.col("cut")
    right_shard = F.col("right_shard")
    routed = points.join(F.broadcast(splits), "shard", "left").withColumns(
        {
            "shard": F.when(goes_right, right_shard).otherwise(F.col("shard")),
            "shard_end": F.when(~goes_right, right_shard).otherwise(F.col("shard_end")),
        }
    )
    return routed.select(*points.columns)
