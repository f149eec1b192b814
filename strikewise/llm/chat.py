"""Build chat training examples from multi-party conversations, one per participant.

In each example, one participant takes the assistant role and all others are named users. Only the
assistant's messages contribute to the loss:

    <|im_start|>user name=Ada
    Shall we?<|im_end|>
    <|im_start|>assistant
    Gladly.<|im_end|>

Long conversations are split at message boundaries into parts of bounded size to limit task memory.
Only multi-part conversations need distributed prefix sums; all others are shuffled once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tiktoken import Encoding

from strikewise.llm.vocabulary import broadcast_encoding
from strikewise.operators.ordered import add_running_totals_by_range
from strikewise.runtime import Lookup, join_lookup

START, END = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"
EXAMPLE_SCHEMA = """perspective string, part bigint, n_parts bigint, first_message bigint, n_messages int,
    text string, trained_spans array<struct<start: int, end: int>>,
    input_ids array<int>, loss_mask array<boolean>"""
PART_COLUMNS = ("part", "n_parts", "first_message")
MESSAGE_SORT_KEY = ("is_unnumbered", "turn", "speaker", "text_hash")
# Characters added to each message's length to account for its markers and role.
MESSAGE_OVERHEAD = 32
TOKENS_PER_BATCH = 500_000


@dataclass(frozen=True)
class ChatFormat:
    """Settings for rendering and tokenizing conversations.

    `narrators` always take the system role and get no perspective of their own. Each part holds the
    messages that start within one range of `part_chars` characters. `vocabulary` is the path to a
    tiktoken rank file; the start and end markers get the two ids after its last token.
    """

    narrators: tuple[str, ...] = ("system",)
    part_chars: int = 65_536
    vocabulary: str | None = None


def render_perspectives(
    messages: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Reads `conv_id`, `turn`, `role` (the speaker) and `text`. Other columns are ignored.

    Returns `conv_id`, `perspective`, `n_messages`, `text`, `trained_spans` (in code points),
    `input_ids` and `loss_mask`. The spans and mask cover the participant's messages and their end
    markers. A row is a complete example if `n_parts` is 1. Otherwise `part` is its zero-based index
    and `first_message` is the index of its first message; use `merge_parts` to reassemble the
    example. Messages are never split or truncated. Markers inside a message or name are encoded as
    ordinary text, so they cannot inject a turn.

    Messages are ordered by turn (nulls last), then by speaker and text hash. Null text is treated
    as empty, and a null or blank role becomes the speaker `unknown`. Rows are deduplicated, and
    those with a null `conv_id` form one conversation. Narrator-only conversations and empty input
    produce no rows.
    """
    speaker = F.trim(F.regexp_replace("role", r"\s+", " "))
    text = F.coalesce("text", F.lit(""))
    cleaned = messages.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        F.coalesce(F.nullif(speaker, F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    sizes = cleaned.groupBy("conversation").agg(F.sum(_message_length()).alias("chars"))
    oversized = Lookup(
        sizes.where(F.col("chars") > chat_format.part_chars), ["conversation"]
    )
    single_parts = _group_into_single_parts(oversized.join_to(cleaned, "anti"))
    return _render_parts(
        single_parts.unionByName(
            _split_into_parts(oversized.join_to(cleaned, "semi"), chat_format)
        ),
        chat_format,
    )


def merge_parts(examples: DataFrame) -> DataFrame:
    """Merge the parts produced by `render_perspectives` into one row per example.

    Merged rows are unbounded in size, so first filter on `n_parts` to the examples that fit the
    model's context window. Single-part examples are not shuffled.
    """
    fields = (
        name for name in examples.columns if name not in ("conv_id", "perspective")
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct(*fields))).alias("parts")
    grouped = (
        examples.where("n_parts > 1")
        .groupBy("conv_id", "perspective")
        .agg(sorted_parts)
    )
    offsets_expr = "aggregate(parts.text, array(0), (n, text) -> n || array(array_max(n) + length(text)))"
    merged = grouped.withColumn("starts", F.expr(offsets_expr)).selectExpr(
        *(
            "conv_id",
            "perspective",
            "0L AS part",
            "1L AS n_parts",
            "0L AS first_message",
        ),
        "aggregate(parts.n_messages, 0, (total, n) -> total + n) AS n_messages",
        "array_join(parts.text, '') AS text",
        """flatten(zip_with(parts.trained_spans, slice(starts, 1, size(parts)), (spans, offset) ->
            transform(spans, s -> named_struct('start', s.start + offset, 'end', s.end + offset))
        )) AS trained_spans""",
        *(
            "flatten(parts.input_ids) AS input_ids",
            "flatten(parts.loss_mask) AS loss_mask",
        ),
    )
    return examples.where("n_parts = 1").unionByName(merged)


def _message_length() -> Column:
    return F.length("text").cast("long") + F.length("speaker") + MESSAGE_OVERHEAD


def _collect_sorted_messages() -> Column:
    return F.sort_array(F.collect_set(F.struct(*MESSAGE_SORT_KEY, "text"))).alias(
        "messages"
    )


def _group_into_single_parts(messages: DataFrame) -> DataFrame:
    """Return one row per conversation, with its messages and distinct `speakers`."""
    conversations = messages.groupBy("conversation").agg(_collect_sorted_messages())
    part_exprs = ("0L AS part", "1L AS n_parts", "0L AS first_message")
    return conversations.selectExpr(
        "*", *part_exprs, "array_distinct(messages.speaker) AS speakers"
    )


def _split_into_parts(messages: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Return one row per part and speaker, including speakers with no messages in that part."""
    with_offsets = add_running_totals_by_range(
        messages.distinct(),
        ["conversation"],
        MESSAGE_SORT_KEY,
        {"n": _message_length()},
    )
    keys = ["conversation", "stretch"]
    buckets = with_offsets.withColumn(
        "stretch", F.expr(f"n_before DIV {chat_format.part_chars}")
    ).groupBy(keys)
    # A long message can span buckets in which no message starts, so renumber parts consecutively.
    increments = {"parts": F.lit(1), "messages": F.col("count")}
    running_totals = add_running_totals_by_range(
        buckets.count(), keys[:1], keys[1:], increments
    )
    part_metadata = running_totals.select(
        *keys, "parts_before", "parts_total", "messages_before"
    )
    parts = join_lookup(
        buckets.agg(_collect_sorted_messages()),
        part_metadata.toDF(*keys, *PART_COLUMNS),
        keys,
    ).drop("stretch")
    speakers = messages.select(
        "conversation", F.array("speaker").alias("speakers")
    ).distinct()
    # The join fans out for conversations with many speakers, so rebalance to avoid skew.
    return parts.join(speakers, "conversation").hint("rebalance")


def _render_parts(parts: DataFrame, chat_format: ChatFormat) -> DataFrame:
    encoding = broadcast_encoding(parts.sparkSession, chat_format.vocabulary)
    flattened = parts.select(
        "conversation.conv_id",
        *PART_COLUMNS,
        "speakers",
        "messages.speaker",
        "messages.text",
    )
    schema = StructType(
        [flattened.schema["conv_id"], *StructType.fromDDL(EXAMPLE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, n_tokens = [], 0
        for part in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            for example in _examples(part, chat_format, encoding.value):
                examples.append(example)
                n_tokens += len(example["input_ids"])
                if n_tokens >= TOKENS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(examples, arrow_schema)
                    examples, n_tokens = [], 0
        if examples:
            yield pa.RecordBatch.from_pylist(examples, arrow_schema)

    return flattened.mapInArrow(render_batches, schema)


def _examples(
    part: dict, chat_format: ChatFormat, encoding: Encoding
) -> Iterator[dict]:
    """Yield one example per non-narrator in `speakers`, encoding each message body only once."""
    start_id = encoding.n_vocab
    end_id = encoding.n_vocab + 1
    encode = encoding.encode_ordinary
    encoded_bodies = [[*encode(text), end_id] for text in part["text"]]
    newline_ids = encode("\n")
    for perspective in (
        name for name in part["speakers"] if name not in chat_format.narrators
    ):
        rendered = []
        offset = 0
        spans = []
        input_ids = []
        loss_mask = []
        for speaker, text, body_ids in zip(
            part["speaker"], part["text"], encoded_bodies
        ):
            is_assistant = speaker == perspective
            other_role = (
                "system" if speaker in chat_format.narrators else f"user name={speaker}"
            )
            role_line = f"{'assistant' if is_assistant else other_role}\n"
            rendered.append(f"{START}{role_line}{text}{END}\n")
            if is_assistant:
                spans.append(
                    (offset + len(START + role_line), offset + len(rendered[-1]) - 1)
                )
            offset += len(rendered[-1])
            header_ids = [start_id, *encode(role_line)]
            input_ids += header_ids + body_ids + newline_ids
            loss_mask += (
                [False] * len(header_ids)
                + [is_assistant] * len(body_ids)
                + [False] * len(newline_ids)
            )
        yield {
            "conv_id": part["conv_id"],
            "perspective": perspective,
            **{name: part[name] for name in PART_COLUMNS},
            "n_messages": len(encoded_bodies),
            "text": "".join(rendered),
            "trained_spans": spans,
            "input_ids": input_ids,
            "loss_mask": loss_mask,
        }
