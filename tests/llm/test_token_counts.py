"""Tests for the token count cache against uncached tokenization, using synthetic text."""

import os

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from strikewise.llm.token_counts import TokenCountCache
from strikewise.llm.tokenizer_files import read_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows, collect_rows

TOKENIZER_FILES = ("piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json")
SPECIAL_TOKEN_TEXTS = (
    "<s>hi</s>",
    "a <|endoftext|> b",
    "a <|ENDOFTEXT|> b",
    "a\N{LOWER ONE EIGHTH BLOCK}b",
)


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_reference_token_counter(filename: str):
    if filename.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(filename)
        )
        return lambda text: len(model.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(filename))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def assert_token_counts_match(cache, spark, rows, filename=TOKENIZER_FILES[0]):
    count_tokens = load_reference_token_counter(filename)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len((text or "").encode()),
            "n_tokens": count_tokens(text),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(cache.count(table(spark, rows))), expected)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_counts_match_reference_tokenizer(spark, tmp_path, file):
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TOKEN_TEXTS,
        "a b",
        "a  b",
        "A b",
        "a b ",
        "long text " * 30_000,
    ]
    rows = [*enumerate(texts), (None, "one"), *[(3, "one")] * 50]
    assert_token_counts_match(
        TokenCountCache(spark, str(tmp_path), get_tokenizer_path(file)),
        spark,
        rows,
        file,
    )


@pytest.mark.parametrize("limits", ["spark", "without_broadcasts"])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, request, limits
):
    request.getfixturevalue(limits)
    cache = TokenCountCache(spark, str(tmp_path))
    initial_rows = [(1, "tea"), (2, "tea"), (3, None), (4, ""), (5, "tea and cake")]
    all_rows = [*initial_rows, (6, "cake"), (7, "cake")]
    for rows, n_entries, n_batches in (
        (initial_rows, 3, 1),
        (all_rows, 4, 2),
        (all_rows, 4, 2),
        ([], 4, 2),
    ):
        assert_token_counts_match(cache, spark, rows)
        assert (cache.stored().count(), len(list(tmp_path.glob("*/batch=*")))) == (
            n_entries,
            n_batches,
        )


def test_cache_hit_is_not_recomputed(spark, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path / "real"))
    docs = table(spark, [(1, "tea")])
    cache.count(docs)
    (batch_dir,) = (tmp_path / "real").glob("*/batch=*")
    # Seed the cache with a deliberately wrong count, written twice to simulate concurrent jobs.
    fake_entry = pq.read_table(batch_dir, columns=["content_digest"]).append_column(
        "n_tokens", [[99]]
    )
    for name in ("batch=a", "batch=b"):
        pq.write_to_dataset(
            fake_entry, tmp_path / "planted" / batch_dir.parent.name / name
        )
    counts_df = TokenCountCache(spark, str(tmp_path / "planted")).count(
        docs, keep=docs.columns
    )
    assert counts_df.select("text", "row", "n_tokens").collect() == [
        ("tea", "extra", 99)
    ]


def test_texts_share_cache_entry_only_when_tokenizer_normalizes_them_identically(
    spark, tmp_path
):
    rows = [(1, "Green  Tea"), (2, "green tea")]
    for filename, n_entries in zip(TOKENIZER_FILES, (2, 2, 1)):
        cache = TokenCountCache(spark, str(tmp_path), get_tokenizer_path(filename))
        assert_token_counts_match(cache, spark, rows, filename)
        assert cache.stored().count() == n_entries


def test_tokenizer_is_versioned_by_content_and_never_truncates(tmp_path):
    truncating_tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path(TOKENIZER_FILES[1])
    )
    truncating_tokenizer.enable_truncation(2)
    truncating_tokenizer.save(str(tmp_path / TOKENIZER_FILES[1]))
    original = read_tokenizer(get_tokenizer_path(TOKENIZER_FILES[1]))
    modified = read_tokenizer(str(tmp_path / TOKENIZER_FILES[1]))
    assert original.version_digest() != modified.version_digest()
    assert original.count("one two three") == modified.count("one two three") == 3


def test_raises_on_unsupported_format_or_unset_tokenizer_dir(monkeypatch):
    with pytest.raises(ValueError, match="none of these kinds"):
        read_tokenizer(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        read_tokenizer()
