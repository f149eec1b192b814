"""Configurable jobs that run the corpus operators on a data directory and produce their full output.

Output that has the `documents` schema can be written as another directory's `documents.parquet`,
so those jobs can be chained in any order.
"""

from pyspark.sql import DataFrame, SparkSession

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


def extract_main_text(
    spark: SparkSession, data_dir: str, labelled_path: str | None = None
) -> DataFrame:
    """Extract the main text of each page, returning `page_id`, `url` and `text`.

    Token weights are fitted on the Parquet table at `labelled_path` (columns `html` and
    `main_text`) or, by default, on the pages whose HTML landmarks identify their main content.
    """
    pages = read_table(spark, data_dir, "pages")
    if labelled_path is None:
        labelled = extraction.label_by_landmarks(pages)
    else:
        labelled = spark.read.parquet(labelled_path)
    return extraction.extract_main_text(
        pages, extraction.fit_token_weights(labelled)
    ).drop("html")


def drop_low_quality(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.7,
    settings: quality.KernelRidge = quality.KernelRidge(),
) -> DataFrame:
    """Fit a quality classifier on all `labels` and keep documents scoring at least `threshold`."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels"), settings
    )
    return quality.drop_low_quality(docs, model, threshold)


def drop_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    similarity: jaccard.SimilaritySettings = jaccard.SimilaritySettings(),
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each cluster."""
    return jaccard.drop_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity
    )


def remove_repeats(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove substrings that occur in an earlier document; return the texts and removed spans."""
    return substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_words
    )


def remove_contaminated(
    spark: SparkSession,
    data_dir: str,
    overlap: decontamination.OverlapSettings = decontamination.OverlapSettings(),
) -> DataFrame:
    """Drop documents that overlap with any item in the `benchmark` table."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.remove_contaminated(docs, benchmark, overlap)


def redact_secrets(
    spark: SparkSession,
    data_dir: str,
    test: secrets.TokenEfficiencySettings = secrets.TokenEfficiencySettings(),
) -> DataFrame:
    """Replace credentials and random keys in the documents with a placeholder."""
    return secrets.redact_secrets(read_table(spark, data_dir, "documents"), test)


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    weights_path: str,
    budget: mixing.TokenBudget = mixing.TokenBudget(),
) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the word count.

    `weights_path` is a CSV file with the header `source,weight`. A malformed line fails the job,
    since its source would otherwise be silently dropped from the mix.
    """
    strict_reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    weights = strict_reader.csv(weights_path, "source string, weight double")
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), weights, budget)


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    target_bytes: int = 2**30,
    min_shards: int = 1,
) -> None:
    """Write the documents to a new directory as shards of similar byte size, one file per shard."""
    docs = read_table(spark, data_dir, "documents")
    sharding.write_shards(
        sharding.shard_documents(docs, target_bytes, min_shards), out_dir
    )


def rotate_perspectives(
    spark: SparkSession, data_dir: str, chat_format: chat.ChatFormat = chat.ChatFormat()
) -> DataFrame:
    """Render, tokenize and mask every conversation with each participant as the assistant."""
    return chat.render_perspectives(
        read_table(spark, data_dir, "conversations"), chat_format
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, queries_path: str, k: int = 5
) -> DataFrame:
    """Find the `k` embeddings with the highest inner product for each query.

    `queries_path` is a Parquet table with `vec_id` and `embedding`.
    """
    index = search.build_approximation_file(read_table(spark, data_dir, "embeddings"))
    return index.search(spark.read.parquet(queries_path), k)


def cluster_embeddings(
    spark: SparkSession,
    data_dir: str,
    settings: clustering.KMeans = clustering.KMeans(),
) -> DataFrame:
    """Return each valid embedding's k-means cluster and its squared distance to the centroid."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return clustering.cluster_vectors(embeddings, settings).distances()


def count_tokens(
    spark: SparkSession, data_dir: str, cache_path: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the tokens in each document, tokenizing only texts that are not already cached.

    `tokenizer` is the path to a `sentencepiece` `.model` file or a `tokenizers` `.json` file.
    """
    cache = TokenCountCache(spark, cache_path, tokenizer)
    return cache.count(read_table(spark, data_dir, "documents"))


def build_manifest(
    spark: SparkSession,
    data_dir: str,
    tree: manifest.MerkleTree = manifest.MerkleTree(),
) -> DataFrame:
    """Compute the dataset's Merkle root and an inclusion proof for each document."""
    return manifest.build_manifest(read_table(spark, data_dir, "documents"), tree)


def audit_copy(
    spark: SparkSession,
    data_dir: str,
    manifest_path: str,
    root: str,
    tree: manifest.MerkleTree = manifest.MerkleTree(),
) -> DataFrame:
    """Report documents that are altered, missing or added relative to the manifest with this root."""
    docs = read_table(spark, data_dir, "documents")
    return manifest.audit_copy(docs, spark.read.parquet(manifest_path), root, tree)
