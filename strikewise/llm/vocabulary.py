"""BPE vocabularies in tiktoken's rank format, read once and broadcast to executors."""

import base64
import os
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits and everything else.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_FILE_BYTES = 64 * 1024 * 1024
# Splits identically, but matches whitespace in blocks so long runs don't overflow the regex stack.
_STRIDING_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{256})*\s+(?!\S)")


def locate(path: str | None, default_file: str) -> Path:
    """Resolve the vocabulary path, defaulting to `default_file` in TOKENIZER_DIR."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a path, or set TOKENIZER_DIR to a folder that holds {default_file}"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_file)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to send to every executor")
    return file


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file, defaulting to the 50k byte-level vocabulary in TOKENIZER_DIR."""
    lines = (
        line.split()
        for line in locate(path, DEFAULT_FILE).read_bytes().splitlines()
        if line
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def broadcast_encoding(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a rank file's encoding, without special tokens. Each Python worker builds it once."""
    encoding = tiktoken.Encoding(
        "corpus",
        pat_str=_STRIDING_PATTERN,
        mergeable_ranks=read_ranks(path),
        special_tokens={},
    )
    return spark.sparkContext.broadcast(encoding)
