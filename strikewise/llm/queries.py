"""Queries that run each corpus operator on a full table in `data_dir` and return a compact report.

Long texts and lists are reported as digests so that runs can be compared cheaply.
"""

import math
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.llm import (
    chat,
    clustering,
    decontamination,
    extraction,
    jaccard,
    manifest,
    mixing,
    quality,
    search,
    secrets,
    sharding,
    substrings,
)
from strikewise.llm.tables import read_table
from strikewise.llm.token_counts import TokenCountCache
from strikewise.runtime import resolve_output_folder

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 4096


def get_reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL that tests use to validate the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of near-equal byte size. `law` names the balancing criterion.

    `grown_shard` is null because adding a leaf to the tree gives no guarantee on row placement.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *sharding.DIMENSIONS,
        sharding.stored_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    sharded = sharding.shard_documents(
        docs, math.inf, min_shards=SHARDS, size=F.col("size")
    )
    return sharded.select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render, tokenize and mask each conversation once per participant."""
    return chat.render_perspectives(read_table(spark, data_dir, "conversations"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document and count the removed words.

    `kept_sha256` is the digest of the remaining words, joined by single spaces.
    """
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept")
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five embeddings by integer inner product for every 50th id, excluding itself.

    Components are scaled by 256 and rounded down first.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return F.when(
            F.abs(scaled) < 2**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", F.transform("embedding", quantize))
    index = search.build_approximation_file(vectors)
    hits = index.search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5, exclude_own_id=True
    )
    return hits.withColumn("score", F.col("score").try_cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix and report the words `taken` from each document across all copies.

    Sources are weighted 5, 2 and 1 round-robin, and each is capped at three epochs.
    """
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and the matching benchmark items.

    `items_sha256` is the digest of the item ids, sorted as strings and joined by commas.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = decontamination.find_contamination(docs, benchmark)
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return contamination.select(
        *("doc_id", "n_words"),
        n_hit.alias("n_hit"),
        F.size("matches").cast("long").alias("n_items"),
        _sha256(F.array_join(F.sort_array("matches.item_id"), ","), "items"),
        (n_hit > 0).alias("contaminated"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest for known formats.

    Spans cover the full match, so an assignment starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(secrets.KINDS)), span.kind).alias(
            "place"
        )
        text = F.concat_ws(":", span.kind, span.match_start, span.end).alias("text")
        return F.struct(span.match_start.alias("start"), kind_rank, text)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    return secrets.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.KNOWN_SHAPES
        ),
        _sha256(format_spans(filter_by_kind(*secrets.KNOWN_SHAPES)), "base"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def is_held_out() -> Column:
    """Flag the 25% of documents held out for evaluating the classifier."""
    return _id_checksum() % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality. `predicted` is 1 at 0.7 or above."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights fitted on pages with article landmarks."""
    pages = read_table(spark, data_dir, "pages")
    weights = extraction.fit_token_weights(extraction.label_by_landmarks(pages))
    extracted = extraction.extract_main_text(pages, weights)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 over four-word shingles."""
    settings = jaccard.SimilaritySettings(shingle_words=4, threshold=0.85)
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), settings
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=8, ten iterations) and report each embedding's cluster and the inertia.

    `centroid_sha256` is the digest of the assigned centroid's components, joined by commas.
    """
    report = clustering.cluster_vectors(
        read_table(spark, data_dir, "embeddings")
    ).report()
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return report.select("*", _sha256(components, "centroid")).drop("centroid")


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 4,096-token context limit.

    If `cache_path` is omitted, a new cache is created in the shared folder.
    """
    cache = TokenCountCache(spark, resolve_output_folder(spark, cache_path))
    counts = cache.count(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's manifest entry, with simulated tampering to show that it is detected.

    When the id's CRC-32 is divisible by 7, the proof is checked against a leaf with `n_chars`
    incremented by one, so verification must fail. `proof_sha256` is the digest of the sibling
    hashes on the path to the root.
    """
    tree = manifest.MerkleTree()
    is_tampered = _id_checksum() % 7 == 0
    leaf_to_verify = tree.leaf(
        n_chars=F.col("n_chars").cast("decimal(20)") + is_tampered.cast("int")
    )
    entries = manifest.build_manifest(
        read_table(spark, data_dir, "documents"), tree, leaf_to_verify
    )
    proof_digest = _sha256(manifest.concat_sibling_digests(F.col("proof")), "proof")
    return entries.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def _sha256(text: Column, prefix: str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256).alias(f"{prefix}_sha256")
