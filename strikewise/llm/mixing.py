"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only the DataFrame API.

Each source is allocated a share of the token budget and contributes as many full epochs as fit in
that share. The remainder is filled by weighted sampling without replacement: each document gets an
exponential sampling key divided by its quality weight, and documents are selected in key order
until the target is reached. Random values are row hashes, so reruns and task retries are
deterministic.

Only keys and sizes are sorted. Each source's quota reduces to an epoch count and a cutoff key. Rows
are compared with the cutoff within their existing partitions, which avoids shuffling the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.operators.ordered import add_running_totals_by_range
from strikewise.runtime import Lookup, join_lookup, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_QUALITY = 1e-6


@dataclass(frozen=True)
class TokenBudget:
    """A budget of `share` times the corpus token count, with each source capped at `max_epochs`.

    A capped source's shortfall is redistributed to the other sources by weight.
    """

    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self):
        if not (self.share >= 0 and self.max_epochs > 0):
            raise ValueError(f"Not a usable budget: {self}")


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace (0 for null). This is the default token count."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0))


def prose_ratio(text_col: str = "text") -> Column:
    """Return the fraction of characters that are not ASCII digits or symbols (default quality)."""
    symbol_count = F.regexp_count(text_col, F.lit(r"[0-9!#$%&*+/<=>@\\^_`{|}~]"))
    return 1 - F.try_divide(symbol_count, F.length(text_col))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code-point order with nulls last."""
    sources = docs.select(F.isnull("source").alias("is_null"), "source").distinct()
    ranked = add_running_totals_by_range(
        sources, [], ["is_null", "source"], {"sources": F.lit(1)}
    )
    weight_idx = (F.col("sources_before") % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit([*map(float, weights)]), weight_idx).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: TokenBudget = TokenBudget(),
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns `doc_id`, `source`, `size`, `source_size`, the source's `target` and `copies`. Each
    source is within half a document of its target. `weights` has columns `source` and `weight`;
    sources without a positive weight are not sampled. Null is treated as a regular source. `size`
    and `quality` default to `word_count` and `prose_ratio`.

    Documents with no tokens are never sampled, and those with null, NaN or non-positive quality are
    sampled last. Rows are deduplicated on id, source and text. Texts are never truncated for
    counting or sampling. Other columns are ignored, and empty input produces empty output.
    """
    plan = _build_mix_plan(
        _keyed_documents(docs, budget.seed, size, quality), weights, budget
    )
    return plan.select(
        "document.doc_id", "group.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: TokenBudget = TokenBudget(),
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Build the mix by replicating each row according to `plan_mix`, preserving all columns.

    `docs` is scanned more than once, so `size` and `quality` must be deterministic. Text is shuffled
    only for duplicate rows, or when there are too many sources or duplicates to broadcast.
    """
    keyed_docs = _keyed_documents(docs, budget.seed, size, quality)
    cutoff = F.max(F.when(F.col("is_drawn"), _sampling_order())).alias("last_drawn")
    by_source = _build_mix_plan(keyed_docs, weights, budget).groupBy("group")
    quotas = by_source.agg(F.max("epochs").alias("epochs"), cutoff)

    has_tokens = (
        F.col("text").rlike(WORD_PATTERN) if size is None else size.cast("long") > 0
    )
    rows = _with_sampling_keys(
        docs.filter(has_tokens), budget.seed, quality, F.struct("*").alias("row")
    )
    is_sampled = F.coalesce(_sampling_order() <= F.col("last_drawn"), F.lit(False))
    explode_copies = F.explode(F.array_repeat(F.lit(True), _copy_count(is_sampled)))
    with_quotas = join_lookup(
        _deduplicate_documents(rows, keyed_docs), quotas, ["group"]
    )
    return with_quotas.select("row", explode_copies).select("row.*")


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("group")


def _document_key(seed: int) -> Column:
    """Build a document key from `doc_id` and the seeded row hash (`draw`) used for sampling."""
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw")
    return F.struct(row_hash, "doc_id").alias("document")


def _sampling_order() -> Column:
    """Return the sort key that determines sampling order within a source."""
    return F.struct("key", "document")


def _copy_count(is_sampled: Column) -> Column:
    return (F.col("epochs") + is_sampled.cast("int")).cast("int")


def _build_mix_plan(
    keyed_docs: DataFrame, weights: DataFrame, budget: TokenBudget
) -> DataFrame:
    # Prefix sums run in range-partitioned blocks, so a source of any size is summed in parallel.
    with_totals = add_running_totals_by_range(
        keyed_docs, ["group"], ["key", "document"], {"size": F.col("size")}
    )
    with_targets = join_lookup(
        with_totals, _compute_source_targets(keyed_docs, weights, budget), ["group"]
    )

    epochs = F.floor(F.try_divide("target", "source_size"))
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.col("size_before") + F.col("size") / 2 < remainder
    copies = F.when(F.col("size") > 0, _copy_count(F.col("is_drawn"))).otherwise(0)
    plan = with_targets.withColumns({"epochs": epochs, "is_drawn": is_sampled})
    return plan.withColumn("copies", copies)


def _with_sampling_keys(
    docs: DataFrame, seed: int, quality: Column | None, payload: Column
) -> DataFrame:
    """Select each row's `document`, `group` and exponential sampling `key`, plus `payload`."""
    quality = F.nanvl(
        (prose_ratio() if quality is None else quality).cast("double"), F.lit(0.0)
    )
    scored = docs.select(
        _document_key(seed), _source_join_key(), quality.alias("quality"), payload
    )
    uniform = (F.shiftrightunsigned("document.draw", 12) + 0.5) / 2**52
    key = -F.log(uniform) / F.greatest("quality", F.lit(MIN_QUALITY))
    return scored.withColumn("key", key).drop("quality")


def _keyed_documents(
    docs: DataFrame, seed: int, size: Column | None, quality: Column | None
) -> DataFrame:
    """Return one row per document with its `size`, sampling `key` and `is_repeated` flag."""
    token_count = F.greatest(
        (word_count() if size is None else size).cast("long"), F.lit(0)
    )
    rows = _with_sampling_keys(docs, seed, quality, token_count.alias("size"))
    unique_docs = rows.groupBy("document", "group").agg(
        F.max("size").alias("size"),
        F.min("key").alias("key"),
        (F.count("*") > 1).alias("is_repeated"),
    )
    return materialize(unique_docs)


def _deduplicate_documents(rows: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Keep the lowest-key row of each duplicated document. Other rows bypass the aggregation."""
    duplicate_keys = keyed_docs.filter("is_repeated").select("document")
    if not duplicate_keys.count():
        return rows
    duplicate_lookup = Lookup(duplicate_keys, ["document"])
    deduplicated = (
        duplicate_lookup.join_to(rows, "semi")
        .groupBy("document", "group")
        .agg(F.min_by("row", "key").alias("row"), F.min("key").alias("key"))
    )
    return duplicate_lookup.join_to(rows, "anti").unionByName(deduplicated)


def _compute_source_targets(
    keyed_docs: DataFrame, weights: DataFrame, budget: TokenBudget
) -> DataFrame:
    """Compute each source's available tokens (`source_size`) and allocated tokens (`target`)."""
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = keyed_docs.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(source_weights, "group", "left").fillna(0.0, ["weight"])
    )
    target_tokens = budget.share * (
        sources.select(F.sum("source_size")).first()[0] or 0
    )

    # Water-filling: raise tokens per unit weight until capped sources' shortfall is redistributed.
    weight = F.col("weight")
    cap = F.col("source_size") * float(budget.max_epochs)
    rate = 0.0
    while True:
        is_capped = cap <= rate * weight
        totals = sources.select(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        )
        capped_tokens, uncapped_weight = totals.first()
        next_rate = (
            (target_tokens - (capped_tokens or 0.0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            target = F.least(cap, rate * weight).alias("target")
            return sources.select("group", "source_size", target)
        rate = next_rate
