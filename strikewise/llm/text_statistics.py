"""Language-agnostic, document-level text statistics for quality filtering."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from strikewise.llm.words import (
    LOWER_CASE,
    flatten_to_bytes,
    rolling_hashes,
    sorted_distinct,
    split_words,
)

_SENTENCE_MARKS = ".,"
_OTHER_MARKS = ":;'\"()-"
_ALARMS = "!?"
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "sentence_marks": _SENTENCE_MARKS,
    "alarms": _ALARMS,
    "symbols": set(string.punctuation) - set(_SENTENCE_MARKS + _OTHER_MARKS + _ALARMS),
}
STATISTICS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "repeated_words",
    "top_word",
    "stutters",
    "repeated_phrases",
    "repeated_lines",
)
PHRASE_WORDS = 3


def text_statistics(texts: pa.Array) -> Iterator[list[float] | None]:
    """Yield the `STATISTICS` (mostly ratios) for each text, or None if it has no words."""
    class_masks = np.array(
        [
            [chr(byte) in chars for byte in range(256)]
            for chars in BYTE_CLASSES.values()
        ],
        float,
    )
    (data, offsets), words = flatten_to_bytes(texts), split_words(texts, LOWER_CASE)
    ngram_hashes = rolling_hashes(words.ids.astype(np.uint64), PHRASE_WORDS)
    for (byte_start, byte_end), (word_start, word_end) in zip(
        pairwise(offsets.tolist()), words.ranges()
    ):
        if word_start == word_end:
            yield None
            continue
        text, word_count = data[byte_start:byte_end], word_end - word_start
        byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(
            text
        )
        nonzero_freqs = byte_freqs[byte_freqs > 0]
        text_ngrams = ngram_hashes[
            word_start : max(word_start, word_end - PHRASE_WORDS + 1)
        ]
        lines = [line for line in text.splitlines() if line]
        yield [
            *(class_masks @ byte_freqs).tolist(),
            -float(nonzero_freqs @ np.log2(nonzero_freqs)),
            np.log(word_count),
            np.log(len(text) / word_count),
            *_word_repetition_ratios(words.ids[word_start:word_end]),
            (len(text_ngrams) - len(sorted_distinct(text_ngrams))) / word_count,
            1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        ]


def _word_repetition_ratios(word_ids: np.ndarray) -> list[float]:
    """Return the fractions of words repeating any word, the most common word, and the previous word."""
    sorted_ids = np.sort(word_ids)
    change_indices = np.flatnonzero(sorted_ids[1:] != sorted_ids[:-1])
    run_bounds = np.concatenate([[-1], change_indices, [len(word_ids) - 1]])
    repeats = run_bounds[1:] - run_bounds[:-1] - 1
    consecutive_repeats = np.count_nonzero(word_ids[1:] == word_ids[:-1])
    return [
        count / len(word_ids)
        for count in (repeats.sum(), repeats.max(), consecutive_repeats)
    ]
