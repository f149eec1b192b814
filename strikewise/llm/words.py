"""Word splitting and hashing for Arrow text batches, processed in bounded chunks within a task."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 * 1024 * 1024

# Byte translation tables that `split_words` can apply first. Both leave non-ASCII text unchanged.
LOWER_CASE = bytes(range(256)).lower()
LOWER_CASE_WITHOUT_PUNCTUATION = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in LOWER_CASE
)

# Odd multipliers with good bit mixing, as in the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: `ids[bounds[i]:bounds[i + 1]]` indexes `vocabulary` for text `i`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, deterministic across tasks."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.ids
        ]

    def ranges(self) -> Iterator[tuple[int, int]]:
        """Return the start and end word offsets of each text."""
        return pairwise(self.bounds.tolist())


def flatten_to_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_words(texts: pa.Array, translation: bytes | None = None) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text has no words."""
    data, offsets = flatten_to_bytes(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data.translate(translation))
    parts = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.filter(is_word).cast(pa.large_binary()).dictionary_encode()
    word_offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes, indexed by start position."""
    for step in doubling_steps(window_size):
        hashes = hashes[:-step] * _SPREAD + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        hashes *= _SCRAMBLE
    return hashes


def doubling_steps(window_size: int) -> Iterator[int]:
    """Yield the shifts for combining pairs of windows until they reach `window_size`."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        current_size += step
        yield step


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays holding each element's range index and value."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Much faster than `np.unique` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them sorted. Ends are exclusive."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a batch into chunks of whole texts, each exceeding `chunk_bytes` by at most one text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // chunk_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def make_text_udf(
    process_chunk: Callable[..., Iterable],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column followed by any other columns.

    `process_chunk` receives a bounded chunk of each column and returns one value per row.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                list(process_chunk(*(column[chunk] for column in columns))), arrow_type
            )
            for chunk in iter_chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic so Catalyst doesn't inline the UDF into filters and evaluate it twice.
    return F.arrow_udf(apply, spark_type).asNondeterministic()
