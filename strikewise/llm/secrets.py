"""Detect credentials in text using known patterns and a token-efficiency test.

A tokenizer trained on natural language has long tokens for words and names, but splits a random
string into tokens of one or two characters. A low characters-per-token ratio therefore detects
keys of any format. Digests and identifiers are just as random but grant no access, so they are
excluded before the test. The scan runs in a single pass with no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tiktoken import Encoding

from strikewise.llm.vocabulary import broadcast_encoding
from strikewise.llm.words import merge_spans, make_text_udf

# Span kinds, in tie-break order for spans with the same start offset.
KINDS = ("assign", "access", "hex", "random")
# Regex and minimum secret length for each known format. The capture group is the secret.
KNOWN_SHAPES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
# Hex lengths of MD5, SHA-1 and the SHA-2 family.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
_DIGEST = re.compile(
    "|".join(
        [*(f"[0-9a-f]{{{length}}}" for length in DIGEST_LENGTHS), r"(?:md5|sha\d+)-.+"]
    ),
    re.IGNORECASE,
)
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
# A name, path or date segment: a number, or single-case or camel-case words with optional
# trailing digits.
_NAME_PART = re.compile(
    r"(?:[a-z]{,15}(?:[A-Z][a-z]{2,14})*|[A-Z]{1,15}|[A-Z][a-z]|\d+T)\d*"
)
# Longer alphabetic strings may be keys, so they skip the test only if their vowel ratio is about
# twice that of random letters.
MIN_VOWEL_RATIO = 0.4
_LONG_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SEPARATORS = re.compile(r"[+/_=-]")


@dataclass(frozen=True)
class TokenEfficiencySettings:
    """Settings for the token-efficiency test.

    A candidate of at least `min_chars` characters is flagged as random if it averages fewer than
    `chars_per_token` characters per token. `vocabulary` is the path to a tiktoken rank file; see
    `vocabulary.read_ranks` for the default.
    """

    chars_per_token: float = 1.9
    min_chars: int = 16
    vocabulary: str | None = None


def scan_secrets(
    docs: DataFrame, settings: TokenEfficiencySettings = TokenEfficiencySettings()
) -> DataFrame:
    """Add or replace `secrets`, an array of (`kind`, `start`, `end`, `match_start`) structs.

    `start` is the offset of the secret itself. `match_start` is the offset of the full match,
    which differs only for keyword assignments, where the match includes the keyword.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then in `KINDS`
    order. Spans of the same kind never overlap, but a string may be reported under several kinds.
    Null or empty text has no spans. Each row is scanned independently and in full, so ids,
    duplicates and other columns have no effect. Empty input returns an empty DataFrame.
    """
    encoding = broadcast_encoding(docs.sparkSession, settings.vocabulary)

    def scan(texts):
        return _find_spans(texts, settings, encoding.value)

    span_schema = "struct<kind: string, start: int, end: int, match_start: int>"
    return docs.withColumn(
        "secrets", make_text_udf(scan, f"array<{span_schema}>")("text")
    )


def redact_secrets(
    docs: DataFrame,
    settings: TokenEfficiencySettings = TokenEfficiencySettings(),
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace the spans that `scan_secrets` finds in `text` with `placeholder`, merging overlaps."""
    encoding = broadcast_encoding(docs.sparkSession, settings.vocabulary)

    def redact(texts):
        for text, spans in zip(texts, _find_spans(texts, settings, encoding.value)):
            decoded, merged_spans = _decode_text(text), merge_spans(
                span[1:3] for span in spans
            )
            offsets = [
                0,
                *(offset for merged in merged_spans for offset in merged),
                None,
            ]
            segments = (
                decoded[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
            yield placeholder.join(segments) if text.is_valid else None

    return docs.withColumn("text", make_text_udf(redact, "string")("text"))


def is_digest_or_identifier(candidate: str) -> bool:
    """Return whether a string consists only of digests, UUIDs, words and numbers."""
    parts = _SEPARATORS.split(_UUID.sub("-", candidate))
    return bool(_DIGEST.fullmatch(candidate)) or all(
        _NAME_PART.fullmatch(part) or _DIGEST.fullmatch(part) or _is_word(part)
        for part in parts
    )


def _is_word(part: str) -> bool:
    vowel_count = sum(map(part.lower().count, "aeiou"))
    return vowel_count >= MIN_VOWEL_RATIO * len(part) and bool(
        _LONG_WORD.fullmatch(part)
    )


def _find_spans(
    texts: pa.Array, settings: TokenEfficiencySettings, encoding: Encoding
) -> list[list[tuple[str, int, int, int]]]:
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in KNOWN_SHAPES.items():
        for row, match in _iter_matches(texts, pattern):
            if len(match[1]) >= min_length:
                spans[row].append((kind, *match.span(1), match.start()))
    for row, match in _iter_matches(
        texts, rf"[A-Za-z0-9+/_-]{{{settings.min_chars},}}={{0,2}}"
    ):
        if is_digest_or_identifier(match[0]):
            continue
        if len(match[0]) < settings.chars_per_token * len(
            encoding.encode_ordinary(match[0])
        ):
            spans[row].append(("random", *match.span(), match.start()))
    return [
        sorted(row_spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for row_spans in spans
    ]


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering in Arrow so only matching rows are decoded."""
    compiled = re.compile(pattern, re.ASCII)
    has_match = pc.match_substring_regex(texts, pattern).fill_null(False)
    for row in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)).tolist():
        for match in compiled.finditer(_decode_text(texts[row])):
            yield row, match


def _decode_text(text: pa.StringScalar) -> str:
    return str(text.as_buffer() or b"", "utf-8", "replace")
