"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes the Spark session, the previous stage's output, and the data directory containing
the `labels` and `benchmark` tables. Columns outside the `documents` schema are passed through, and
empty input produces empty output.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from strikewise.llm import decontamination, jaccard, mixing, quality, sharding
from strikewise.llm.queries import (
    QUALITY_THRESHOLD,
    SHARDS,
    SOURCE_WEIGHTS,
    training_labels,
)
from strikewise.llm.tables import read_table
from strikewise.runtime import resolve_output_folder
from strikewise.sources.storage import exists, read_marker, write_marker

MAX_SHARD_BYTES = 2**30


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents.

    Texts that are null or contain no words are also dropped. Long texts are scored without
    truncation, nulls in other columns have no effect, and duplicate rows get the same result.
    """
    model = quality.fit_quality_model(docs, training_labels(spark, sf_dir))
    return quality.drop_low_quality(docs, model, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    One row is kept per id, and all rows with a null id are kept. Texts that are null or contain no
    words never match. Long texts are compared on all their shingles.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows get the same
    result.
    """
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights, with up to 3 copies per document.

    Duplicate rows count once, texts that are null or contain no words are dropped, and long texts
    are never truncated.
    """
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot`, using 16 size-balanced shards, or more if they would exceed 1 GiB.

    Copies of a document get the same shard and distinct slots. A null text counts as one byte,
    null metadata values sort first in their dimension, and long texts are never split across shards.
    """
    return sharding.shard_documents(docs, MAX_SHARD_BYTES, min_shards=SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each stage writes Parquet to a subdirectory named after it, which the next stage reads. If
    `out_dir` is omitted, a new directory under `spark.checkpoint.dir` is used. A rerun into the same
    directory resumes after the last completed stage, so the inputs must not change between runs.
    Partial output is left in place, and retries write to `<name>.1`, `<name>.2` and so on.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path, marker = _resolve_stage_attempt(spark, f"{output_dir}/{name}")
        if marker is None:
            stage(spark, docs, sf_dir).write.parquet(path)
            write_marker(spark, f"{path}/_finished", source=sf_dir)
        elif marker["source"] != sf_dir:
            raise FileExistsError(f"{path} was made from {marker['source']}")
        docs = spark.read.parquet(path)
    return docs


def _resolve_stage_attempt(
    spark: SparkSession, first_path: str
) -> tuple[str, dict | None]:
    """Return the path and marker of a stage's completed attempt, or an unused path and None."""
    for attempt in count():
        path = f"{first_path}.{attempt}" if attempt else first_path
        marker = read_marker(spark, f"{path}/_finished")
        if marker is not None or not exists(spark, path):
            return path, marker
