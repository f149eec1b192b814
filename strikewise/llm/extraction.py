"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, and a linear scan finds the token span with the
highest sum. Token weights are learned from labelled pages: a word scores its kind's content ratio
(the fraction of occurrences in the main text), and a tag is penalized in proportion to one minus
that ratio. Element names, such as CSS classes, are counted the same way and lower the scores of the
words they enclose. If a page has a landmark, such as an `article` element, all its ratios are
adjusted by a fixed rule. This rule is not learned, because landmarks can supply the labels.
Extraction runs in a single pass with no shuffle.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.llm.markup import (
    Page,
    Token,
    assumed_share,
    iter_text_blocks,
    mark_boilerplate,
    min_content_ratios,
    parse_page,
)
from strikewise.llm.words import make_text_udf

# Penalty for a tag that is never in the main text, where a word that always is scores 1.
TAG_COST = 3.25
# Prior content ratios for token kinds unseen in training. Each is weighted as one observation.
PRIOR_SHARE, LINK_PRIOR_SHARE = 0.5, 0.01
# Interpolation weight that moves content ratios towards 1 inside a landmark and 0 outside it.
LANDMARK_CONFIDENCE = 0.98
# Element names have unbounded cardinality, so they are hashed into this many buckets.
NAME_BUCKETS = 2**16


@dataclass(frozen=True)
class TokenWeights:
    """Main-text and total occurrence counts for each token kind or element name bucket."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def scores(self, page: Page) -> list[float]:
        """Score each token. For boilerplate such as menus and ads, only the outer tags count."""
        return list(self._scores(page, *self._judged(page)))

    def main_text(self, page: Page) -> str:
        """Return the text of the highest-scoring span, expanded to block boundaries."""
        tokens, element_ratios = self._judged(page)
        best_span = max_sum_subarray(self._scores(page, tokens, element_ratios))
        start, end = best_span.start, best_span.stop
        while best_span and start > 0 and not tokens[start - 1].ends_block:
            start -= 1
        while best_span and end < len(tokens) and not tokens[end].ends_block:
            end += 1
        return _tokens_to_text(tokens, range(start, end))

    def _share(self, kind: str, prior: float) -> float:
        content_count, total_count = self.counts.get(kind, (0, 0))
        return (content_count + prior) / (total_count + 1)

    def _judged(self, page: Page) -> tuple[list[Token], list[float]]:
        ratios = min_content_ratios(
            page.named, lambda n: self._share(_name_bucket_key(n), assumed_share(n))
        )
        return mark_boilerplate(page.tokens, ratios), ratios

    def _scores(
        self, page: Page, tokens: list[Token], element_ratios: list[float]
    ) -> Iterator[float]:
        for index, token in enumerate(tokens):
            is_link = token.kind == "link words"
            ratio = self._share(
                token.kind, LINK_PRIOR_SHARE if is_link else PRIOR_SHARE
            )
            if index not in page.story:
                ratio *= min(element_ratios[token.named] / PRIOR_SHARE, 1)
            if page.landmark and not (is_link and index in page.landmark):
                ratio += LANDMARK_CONFIDENCE * ((index in page.landmark) - ratio)
            score = token.words * ratio if token.text else TAG_COST * (ratio - 1)
            yield 0.0 if token.is_furniture else score


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add or replace the `text` column with the article extracted from the full page in `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; `<br>` ends a block. Scripts, styles, menus, ads, forms and comments are removed,
    even inside the article. Ties between spans resolve to the first. Null, empty or wordless pages
    produce an empty string. Rows are processed independently, so IDs, duplicates and other columns
    have no effect, and an empty input returns an empty DataFrame.
    """

    def extract(sources):
        return map(weights.main_text, _parse_pages(sources))

    return pages.withColumn("text", make_text_udf(extract, "string")("html"))


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights on `html` pages labelled with their `main_text` (one block per line).

    Rows with no main text are ignored. If none remain, the weights fall back to the priors.
    """
    count_udf = make_text_udf(
        _count_tokens_by_kind, "array<struct<kind string, content bigint, seen bigint>>"
    )
    counts = labelled_pages.filter("main_text != ''").select(
        count_udf("html", "main_text").alias("all")
    )
    # Safe to collect: a few hundred token kinds plus at most `NAME_BUCKETS` name buckets.
    totals = (
        counts.select(F.inline("all")).groupBy("kind").sum("content", "seen").collect()
    )
    return TokenWeights(
        {
            kind: (content_count, total_count)
            for kind, content_count, total_count in totals
        }
    )


def label_by_landmarks(pages: DataFrame, max_pages: int = 5_000) -> DataFrame:
    """Label pages automatically, using the `story` span in each page's markup as its main text.

    Samples at most `max_pages` distinct pages, taking those with the lowest hashes.
    """
    fraction = min(2 * max_pages / max(pages.count(), 1), 1.0)
    candidates = (
        pages.select("html")
        .filter(_sampling_key() <= fraction)
        .distinct()
        .orderBy(_sampling_key())
    )

    def extract_labels(sources):
        for page in _parse_pages(sources):
            tokens = mark_boilerplate(
                page.tokens, min_content_ratios(page.named, assumed_share)
            )
            yield _tokens_to_text(tokens, page.story)

    sample = candidates.limit(max_pages).repartition("html")
    return sample.withColumn(
        "main_text", make_text_udf(extract_labels, "string")("html")
    )


def max_sum_subarray(scores: Iterable[float]) -> range:
    """Return the first contiguous range with the highest sum, or an empty one if none is positive."""
    best_span = range(0)
    max_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > max_sum:
            best_span = range(start, index + 1)
            max_sum = running_sum
    return best_span


def _name_bucket_key(name: str) -> str:
    return f"name {zlib.crc32(name.encode()) % NAME_BUCKETS}"


def _sampling_key() -> Column:
    return F.shiftrightunsigned(F.xxhash64("html"), 11) / 2**53


def _parse_pages(sources: pa.Array) -> Iterator[Page]:
    for source in sources.cast(pa.large_binary()).to_pylist():
        yield parse_page((source or b"").decode("utf-8-sig", "replace"))


def _tokens_to_text(tokens: list[Token], span: range) -> str:
    return "\n".join(text for text, _ in iter_text_blocks(tokens, span))


def _align_label_to_tokens(page: Page, main_text: str) -> set[int]:
    """Return the token indices of the span that best matches the label.

    Includes one tag on each side and excludes blocks that are not in the label.
    """
    label_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    blocks = list(iter_text_blocks(page.tokens, range(len(page.tokens))))
    best_span = max_sum_subarray(
        len(text) if text in label_lines else -len(text) for text, _ in blocks
    )
    region = (
        range(blocks[best_span[0]][1].start - 1, blocks[best_span[-1]][1].stop + 1)
        if best_span
        else best_span
    )
    return set(region).difference(
        *(span for text, span in blocks if text not in label_lines)
    )


def _count_tokens_by_kind(
    sources: pa.Array, main_texts: pa.Array
) -> Iterator[list[tuple]]:
    for page, main_text in zip(_parse_pages(sources), main_texts.to_pylist()):
        label_indices, content_counts, total_counts = (
            _align_label_to_tokens(page, main_text),
            Counter(),
            Counter(),
        )
        # For each named element that contains words, track whether any of them are main text.
        has_content = {}
        for index, token in enumerate(page.tokens):
            increment = token.words if token.text else 1
            is_content = index in label_indices and not token.is_furniture
            total_counts[token.kind] += increment
            content_counts[token.kind] += increment * is_content
            if token.words:
                has_content[token.named] = is_content or has_content.get(
                    token.named, False
                )
        for element_index, (names, parent) in reversed(list(enumerate(page.named))):
            if element_index in has_content:
                has_content[parent] = has_content[element_index] or has_content.get(
                    parent, False
                )
                total_counts.update(map(_name_bucket_key, names))
                content_counts.update(
                    map(_name_bucket_key, names if has_content[element_index] else ())
                )
        yield [
            (kind, content_counts[kind], count) for kind, count in total_counts.items()
        ]
