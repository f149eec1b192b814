"""A content-addressed token count cache that avoids re-encoding text with the same tokenizer.

Counts are keyed by two digests: one of the text after the tokenizer normalises it, and one of the
tokenizer version. Counting joins the corpus digests to the cache, encodes one text per distinct
cache miss, and appends the new counts. Texts are shuffled at most once, for deduplication. If the
misses are small enough to broadcast, only the uncached texts are shuffled.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.llm.tables import checkpoint_and_clean_shuffle
from strikewise.llm.tokenizer_files import read_tokenizer
from strikewise.llm.words import make_text_udf
from strikewise.runtime import fits_broadcast, join_lookup
from strikewise.sources.storage import read_table

CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


class TokenCountCache:
    """Cached token counts for one tokenizer, stored under `<path>/tokenizer_digest=<version>`.

    `tokenizer_path` is passed to `tokenizer_files.read_tokenizer`. Multiple tokenizers can share a
    cache path. A count is fully determined by its two digests, so interrupted, retried or
    concurrent appends are safe: at worst a count is duplicated or recomputed.
    """

    def __init__(
        self, spark: SparkSession, path: str, tokenizer_path: str | None = None
    ):
        tokenizer = read_tokenizer(tokenizer_path)
        self._spark = spark
        self._path = f"{path}/tokenizer_digest={tokenizer.version_digest()}"
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    def stored(self) -> DataFrame:
        """Return every cached `content_digest` with its `n_tokens`."""
        return read_table(self._spark, self._path, CACHE_SCHEMA).drop("batch")

    def count(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's `keep` columns, plus `n_bytes` and `n_tokens` for its full `text`.

        BOS, EOS and padding tokens are excluded, and texts are never chunked or truncated. Null
        text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows are joined on
        content only, so null and duplicate ids are safe, and duplicate rows are preserved.
        Other columns are ignored, and empty input produces empty output.
        """
        n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        passthrough_cols = [
            name for name in keep if name.lower() not in ("n_bytes", "n_tokens")
        ]
        digests = checkpoint_and_clean_shuffle(
            docs.select(
                F.struct(*passthrough_cols, n_bytes.alias("n_bytes")).alias("row"),
                self._digest(),
            )
        )
        distinct_digests = digests.select("content_digest").distinct()
        misses = checkpoint_and_clean_shuffle(
            distinct_digests.join(self.stored(), "content_digest", "anti")
        )
        if not misses.isEmpty():
            self._append(self._missing_texts(docs, misses))
        counts = (
            self.stored().join(distinct_digests, "content_digest", "semi").distinct()
        )
        return join_lookup(digests, counts, ["content_digest"]).select(
            "row.*", "n_tokens"
        )

    def _missing_texts(self, docs: DataFrame, misses: DataFrame) -> DataFrame:
        """Return one text per cache miss. Duplicates are also dropped map-side, before the shuffle."""
        texts = docs.select("text", self._digest())
        if fits_broadcast(misses):
            uncached_texts = texts.join(F.broadcast(misses), "content_digest", "semi")
            return uncached_texts.dropDuplicates(["content_digest"])
        # Deduplicate first so the join can reuse the partitioning without another shuffle.
        return texts.dropDuplicates(["content_digest"]).join(
            misses, "content_digest", "semi"
        )

    def _append(self, texts: DataFrame) -> None:
        tokenizer = self._tokenizer

        def count_tokens(batch: pa.Array) -> Iterator[int]:
            return map(tokenizer.value.count, _decode_texts(batch))

        n_tokens = make_text_udf(count_tokens, "bigint")("text").alias("n_tokens")
        path = f"{self._path}/batch=b{uuid.uuid4().hex}"
        texts.select("content_digest", n_tokens).write.parquet(path)

    def _digest(self) -> Column:
        tokenizer = self._tokenizer

        def compute_digests(batch: pa.Array) -> Iterator[bytes]:
            normalised = map(tokenizer.value.normalise, _decode_texts(batch))
            return (hashlib.sha256(text.encode()).digest() for text in normalised)

        return make_text_udf(compute_digests, "binary")("text").alias("content_digest")


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    for text in texts.cast(pa.large_binary()).to_pylist():
        yield (text or b"").decode("utf-8", "replace")
