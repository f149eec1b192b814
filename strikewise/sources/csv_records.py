"""Read CSV files as blocks of lines and split them into records in the tasks that read them.

Whether a line break is quoted depends on everything before it, which is why Spark's multi-line
reader assigns a whole file to one task. However, a block can only start outside or inside quotes,
so two flags describe it: whether it ends inside quotes when it starts outside, and whether it does
when it starts inside. Composing these state transitions along a file gives each block's actual
starting state. The only text shuffled is lines that continue a record from an earlier block.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikewise.operators.ordered import preceding_rows_window
from strikewise.runtime import Lookup, join_lookup
from strikewise.sources.vendor import BYTE_ORDER_MARK

# A quote opens a field only at its start, ignoring spaces. Embedded quotes are escaped by doubling.
OPEN_FIELD = r' *+"(?:[^"]++|"")*+'
FIELD = rf'{OPEN_FIELD}"[^,\n]*+|(?! *+")[^,\n]*+'
RECORD = rf"(?:{FIELD})(?:,(?:{FIELD}))*+"
# Matches lines whose fields contain no quotes, commas or line feeds. Uses RE2 syntax for Arrow.
SIMPLE_LINES = r'\A(?:(?:"[^",\n]*"|[^",\n]*)(?:,|\r?\n|\r?\z))*\z'
BYTES_PER_TASK = 32 * 1024 * 1024
WHOLE_FILE_BYTES = 128 * 1024
COMPRESSED_NAME = (
    r"(?i)\.(?:gz|gzip|bz2|deflate|snappy|lz4|lzo|lzo_deflate|zst|zstd|br|xz)\z"
)


def read_blocks(text: DataFrame, binary_files: DataFrame | None = None) -> DataFrame:
    """Concatenate the lines of a text scan into one `text` block per Arrow batch and file split.

    Every line ends in a line feed. A file's first line is moved to its block's `header`, leaving an
    empty line in `text`. Each evaluation rereads the files and produces the same blocks with the
    same `block` IDs. Blocks flagged `is_simple` are known to match `SIMPLE_LINES`.

    If `binary_files`, a binary scan of the same files, is given, each small file is read from it as
    one block. Initializing a line reader costs several times as much as reading such a file.
    """
    spark = text.sparkSession
    # Spark estimates the file open cost in megabytes, so it would start a task per few small files.
    size_bytes = int(str(text._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism, size_bytes // BYTES_PER_TASK
    )
    if binary_files is None:
        raw_blocks = _pack_lines(text, num_partitions)
    else:
        is_compressed = F.col("_metadata.file_name").rlike(COMPRESSED_NAME)
        is_small = (F.col("_metadata.file_size") <= WHOLE_FILE_BYTES) & ~is_compressed
        small_files = _normalize_whole_files(binary_files.filter(is_small)).coalesce(
            num_partitions
        )
        raw_blocks = _pack_lines(text.filter(~is_small), num_partitions).unionByName(
            small_files
        )
    header = F.when(F.col("is_first"), F.substring_index("text", "\n", 1))
    # Slice as binary to avoid counting the characters of the whole block.
    body = F.substr(F.col("text").cast("binary"), F.octet_length(header) + 1)
    blocks = raw_blocks.select(
        *(
            "path",
            "split_start",
            "is_simple",
            F.monotonically_increasing_id().alias("block"),
        ),
        header.alias("header"),
        F.concat(F.coalesce(body.cast("string"), "text"), F.lit("\n")).alias("text"),
    )
    # Pin the partitioning via an RDD. Otherwise each query re-splits the files by available cores.
    pinned_jdf = spark._jsparkSession.createDataFrame(
        blocks._jdf.rdd(), blocks._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def _normalize_whole_files(binary_files: DataFrame) -> DataFrame:
    """Return one block per file, stripping the BOM and final line feed as a line reader does."""
    content = F.col("content")
    text = content.cast("string")
    start = F.when(
        text.startswith(BYTE_ORDER_MARK), len(BYTE_ORDER_MARK.encode())
    ).otherwise(0)
    end = F.length(content) - text.endswith("\n").cast("int")
    return binary_files.select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(0).cast("long").alias("split_start"),
        F.lit(True).alias("is_first"),
        F.substr(content, start + 1, end - start).cast("string").alias("text"),
        F.lit(False).alias("is_simple"),
    )


def _pack_lines(text: DataFrame, num_partitions: int) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split = None
        for batch in filter(len, batches):
            paths, splits, lines = batch.columns
            is_new_split = pc.or_(
                *(pc.not_equal(ids[1:], ids[:-1]) for ids in (paths, splits))
            )
            starts = np.flatnonzero(
                np.append(True, is_new_split.to_numpy(zero_copy_only=False))
            )
            is_first = splits.to_numpy()[starts] == 0
            is_first[0] &= (paths[0].as_py(), splits[0].as_py()) != last_split
            last_split = paths[-1].as_py(), splits[-1].as_py()
            lines_by_split = pa.ListArray.from_arrays(
                np.append(starts, len(batch)), lines
            )
            texts = pc.binary_join(lines_by_split, pa.scalar("\n", lines.type))
            columns = [
                paths.take(starts),
                splits.take(starts),
                pa.array(is_first),
                texts,
            ]
            columns.append(
                pc.match_substring_regex(texts.cast(pa.large_binary()), SIMPLE_LINES)
            )
            yield pa.record_batch(
                columns, ["path", "split_start", "is_first", "text", "is_simple"]
            )

    lines = text.select("_metadata.file_path", "_metadata.file_block_start", "value")
    schema = "path string, split_start bigint, is_first boolean, text string, is_simple boolean"
    return lines.coalesce(num_partitions).mapInArrow(pack_batches, schema)


def count_line_feeds(text: Column) -> Column:
    """Count the line feeds in `text`."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))


def ends_in_quotes(text: Column) -> Column:
    """Return whether `text`, parsed from the start of a record, ends inside a quoted field."""
    return text.rlike(rf"\A(?:(?:{FIELD}),)*+{OPEN_FIELD}\z")


def quote_boundaries(text: Column, is_simple: Column) -> Column:
    """Return the line counts needed to reassemble records that span block boundaries.

    `closing` is the number of leading lines that complete the open record if the block starts
    inside quotes, or 0 if the record stays open. `open_if_outside` and `open_if_inside` are the
    number of trailing lines that form an incomplete record, for each starting state.
    """

    def count_incomplete_lines(block: Column) -> Column:
        return count_line_feeds(
            F.regexp_extract(block, rf"(?s)\A(?:{RECORD}\n)*+(.*)", 1)
        )

    quoted_text = F.concat(F.lit('"'), text)
    closing_lines = count_line_feeds(F.regexp_extract(quoted_text, rf"\A{RECORD}\n", 0))
    can_open_quote = ~is_simple & text.contains('"')
    return F.struct(
        closing_lines.alias("closing"),
        F.when(can_open_quote, count_incomplete_lines(text))
        .otherwise(0)
        .alias("open_if_outside"),
        F.when(is_simple & (closing_lines > 0), 0)
        .otherwise(count_incomplete_lines(quoted_text))
        .alias("open_if_inside"),
    )


def split_plain_records(
    blocks: DataFrame, block_metadata: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Split blocks into one row per `line`, with its `line_no` and the columns in `keep`.

    Only blocks listed in `block_metadata` are included. It holds each block's `path`, line count
    (`lines`) and starting line number (`first_line`).
    """
    joined = join_lookup(
        blocks, block_metadata.select("block", "first_line", *keep), ["block"], "inner"
    )
    return _explode_lines(joined, F.split("text", "\n"), keep)


def split_quoted_records(
    blocks: DataFrame, block_metadata: DataFrame, keep: Sequence[str], max_lines: int
) -> DataFrame:
    """Split blocks like `split_plain_records`, but support quoted multi-line records.

    A record's first `line` holds its full text, and its remaining lines are empty. `block_metadata`
    must also have each block's `quote_boundaries` as `edges`. A quote that is not closed within
    `max_lines` is treated as unmatched, and its lines are left unchanged.
    """
    text, head, tail, continuation = map(F.col, ("text", "head", "tail", "rest"))
    boundaries = _resolve_block_boundaries(block_metadata, max_lines).select(
        "block", "first_line", head, tail, "owner", *keep
    )
    lookup = Lookup(boundaries, ["block"], continued=F.count("owner"))
    joined = lookup.join_to(blocks, "inner")
    head_text = F.expr(r"substring_index(text, '\n', head)")
    if lookup.measures["continued"]:
        fragments = F.collect_list(F.struct("first_line", head_text.alias("text")))
        merged_fragments = F.concat(
            F.array_join(F.sort_array(fragments)["text"], "\n"), F.lit("\n")
        )
        by_owner = joined.filter("owner IS NOT NULL").groupBy(
            F.col("owner").alias("block")
        )
        joined = join_lookup(
            joined, by_owner.agg(merged_fragments.alias("rest")), ["block"]
        )
    else:
        joined = joined.withColumn("rest", F.lit(None).cast("string"))

    def to_lines(record: Column) -> Column:
        padded = F.concat(
            F.array(record), F.array_repeat(F.lit(""), count_line_feeds(record))
        )
        single_line = F.when(~record.contains("\n"), F.array(record))
        return single_line.when(count_line_feeds(record) < max_lines, padded).otherwise(
            F.split(record, "\n")
        )

    has_unmatched_quote = (head > 0) & F.isnull("owner")
    empty_lines = F.array_repeat(F.lit(""), head)
    text_after_head = F.when(
        head > 0, F.substr(text, F.length(head_text) + 2)
    ).otherwise(text)
    records = F.regexp_extract_all(
        F.concat_ws("", text_after_head, continuation), F.lit(rf"\G({RECORD})\n")
    )
    unterminated_tail = F.expr(
        r"if(rest IS NULL, substring_index(text, '\n', -tail - 1), '')"
    )
    lines = F.concat(
        F.when(has_unmatched_quote, F.split(head_text, "\n")).otherwise(empty_lines),
        F.flatten(F.transform(records, to_lines)),
        F.split(unterminated_tail, "\n"),
    )
    joined = joined.withColumn("is_simple", F.col("is_simple") & (head == 0))
    is_plain = F.col("is_simple") | ((head == 0) & ~text.contains('"'))
    return _explode_lines(
        joined, F.when(is_plain, F.split(text, "\n")).otherwise(lines), keep
    )


def _explode_lines(blocks: DataFrame, lines: Column, keep: Sequence[str]) -> DataFrame:
    passthrough_columns = ("block", "is_simple", *keep)
    exploded = blocks.select(
        *passthrough_columns, "first_line", F.posexplode(lines).alias("index", "line")
    )
    return exploded.selectExpr(
        *passthrough_columns, "first_line + index AS line_no", "line"
    )


def _resolve_block_boundaries(block_metadata: DataFrame, max_lines: int) -> DataFrame:
    """Count the lines that continue from an earlier block (`head`) and into a later one (`tail`).

    `owner` is the block where the head's record starts, or null after an unmatched quote.
    """
    begins_inside = F.col("begins_inside")
    tail_sql = """CASE WHEN NOT begins_inside THEN edges.open_if_outside
        WHEN edges.closing > 0 THEN edges.open_if_inside ELSE 0 END"""
    head_sql = "if(begins_inside, if(edges.closing > 0, edges.closing, lines), 0)"
    tail_start = F.expr(
        "if(tail > 0, struct(block, first_line + lines - tail AS line_no), NULL)"
    )
    closing_line = F.expr("if(edges.closing > 0, first_line + edges.closing - 1, NULL)")
    reverse_window = Window.partitionBy("path").orderBy(F.desc("first_line"))
    record_start = F.last(tail_start, True).over(
        preceding_rows_window(["path"], ["first_line"])
    )
    record_end = F.last(closing_line, True).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _add_quote_state(block_metadata)
        .withColumns({"head": F.expr(head_sql), "tail": F.expr(tail_sql)})
        .withColumn(
            "owner",
            F.when(
                begins_inside & (record_end - record_start.line_no < max_lines),
                record_start.block,
            ),
        )
    )


def _add_quote_state(block_metadata: DataFrame) -> DataFrame:
    """Add `begins_inside`, which is true for blocks that start inside a quoted field."""
    preceding_window = preceding_rows_window(["path"], ["first_line"])
    opens_quote = F.col("edges.open_if_outside") > 0
    stays_quoted = F.col("edges.open_if_inside") > 0
    flipped = F.col("flipped")
    # A block preserves, flips or resets the quote state. Only flips since the last reset matter.
    last_reset = F.last(
        F.when(opens_quote == stays_quoted, opens_quote != flipped), ignorenulls=True
    ).over(preceding_window)
    with_parity = block_metadata.withColumn(
        "flipped",
        F.count_if(opens_quote & ~stays_quoted).over(preceding_window) % 2 == 1,
    )
    return with_parity.withColumn(
        "begins_inside", F.coalesce(last_reset, F.lit(False)) != flipped
    )
