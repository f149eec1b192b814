"""Word-level suffix array for one shard of documents, with vectorized pattern search."""

from collections.abc import Iterator

import numpy as np

from strikewise.llm.words import TokenizedTexts


class SuffixArray:
    """All suffixes of a shard, sorted lexicographically by word id.

    Each document ends with a unique sentinel token, so matches never cross document boundaries.
    """

    def __init__(self, words: TokenizedTexts):
        doc_idx = np.arange(len(words.bounds) - 1)
        self.tokens = np.insert(
            words.ids, words.bounds[1:], len(words.vocabulary) + doc_idx
        )
        self.order = sort_suffixes(self.tokens)
        self._document_starts = words.bounds[:-1] + doc_idx

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to document indices and word offsets within those documents."""
        doc_idx = np.searchsorted(self._document_starts, positions, "right") - 1
        return doc_idx, positions - self._document_starts[doc_idx]

    def matches(self, pattern: np.ndarray, min_lengths: np.ndarray) -> Iterator[tuple]:
        """Search for every suffix of `pattern`, which must end with an id absent from the shard.

        Yields (length, suffixes, starts, ends) by ascending length. Each half-open range of `order`
        matches its pattern suffix for exactly `length` words. Matches of suffix `i` shorter than
        `min_lengths[i]`, which must be at least 1, are omitted. A suffix is pruned once all its
        matches are contained in matches of the preceding suffix, so a long verbatim passage is
        traversed once rather than once per word.
        """
        suffixes, length = np.arange(len(pattern)), 0
        start = np.zeros_like(suffixes)
        end = np.full_like(suffixes, len(self.order))
        while suffixes.size:
            word_ids = pattern[suffixes + length]
            next_start = self._first_at_least(word_ids, length, start, end)
            next_end = self._first_at_least(word_ids + 1, length, next_start, end)
            low = np.stack([start, next_end])
            high = np.stack([next_start, end])
            is_long_enough = length >= min_lengths[suffixes]
            is_redundant = np.zeros(suffixes.size, bool)
            match_counts = end - start
            next_counts = next_end - next_start
            is_redundant[1:] = (np.diff(suffixes) == 1) & (
                match_counts[1:] == next_counts[:-1]
            )
            emit_mask = (low < high) & is_long_enough & ~is_redundant
            if emit_mask.any():
                yield length, np.broadcast_to(suffixes, emit_mask.shape)[
                    emit_mask
                ], low[emit_mask], high[emit_mask]
            is_active = (next_start < next_end) & ~(is_long_enough & is_redundant)
            suffixes = suffixes[is_active]
            start = next_start[is_active]
            end = next_end[is_active]
            length += 1

    def _first_at_least(
        self, word_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the lower bound of its word id at offset `depth`.

        Suffixes within a range must share their first `depth` words.
        """
        while (is_active := low < high).any():
            middle = (low + high) // 2
            position = self.order.take(middle, mode="clip") + depth
            is_below = is_active & (self.tokens.take(position, mode="clip") < word_ids)
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low


def sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting only the still-tied suffixes in each pass.

    Token ids must be contiguous from 0, and the last token must be unique.
    """
    size, step = len(tokens), 1
    order = np.arange(size)
    tied = np.arange(size)
    ranks = tokens.astype(np.int64)
    while tied.size:
        suffixes = order[tied]
        keys = ranks[suffixes] * size + ranks.take(suffixes + step, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        step *= 2
    return order
