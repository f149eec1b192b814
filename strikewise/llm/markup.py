"""Fault-tolerant, single-pass HTML parsing into a flat sequence of tag and text tokens."""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, groupby
from typing import NamedTuple

# HTML inline elements and void elements (those without an end tag).
INLINE = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by a sibling with the same tag.
CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that form a paragraph or part of one. All other elements are treated as containers.
PARAGRAPH_LEVEL = INLINE | HEADINGS | {"p", "pre"}
# The remaining HTML elements that contain text. Unlisted tags share the token kind `<other>`.
CONTAINERS = frozenset(
    """address article aside blockquote body caption center details div dl fieldset figcaption
    figure footer form head header html main nav ol section summary table tbody thead ul""".split()
)
# Tags and ARIA roles that mark a page's main content.
LANDMARKS = ("article", "main")
# Elements whose HTML semantics exclude them from the main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav object select svg template".split()
)
# Words in a class, id or role that indicate boilerplate, and words that only describe layout.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer form gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar""".split()
)
LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons container content global inline inner item
    left links list main posts right section site slot stories top unit widget wrap
    wrapper""".split()
)
# An element is boilerplate if any of its names has a content ratio below this threshold.
BOILERPLATE_THRESHOLD = 0.05
_KNOWN_TAGS = PARAGRAPH_LEVEL | VOID | CLOSED_BY_SIBLING | CONTAINERS
_WORD_OF_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
            (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
        | (?P<slash>/?)(?P<name>[a-z][^\s/>]*)
            (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
        | [!?/][^>]*(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric character references this long are invalid and can exceed Python's int conversion limit.
_LONG_NUMBER = re.compile(r"&#\d{100,};?")


class Token(NamedTuple):
    """A tag (kind `<name>`) or a text node (kind `link words` or `words in <name>`).

    `named` is the index of the nearest enclosing `NamedElement`. `container` is the index of the
    first token in the nearest enclosing container. `is_furniture` flags boilerplate.
    """

    kind: str
    text: str
    words: int
    ends_block: bool
    is_furniture: bool
    named: int
    container: int


class NamedElement(NamedTuple):
    """An element's names (classes, id and role) and the index of its nearest named ancestor."""

    names: tuple[str, ...]
    parent: int


class Page(NamedTuple):
    """A parsed page. `landmark` is the token range marked up as the article, if any.

    It covers the `article` or `main` element (by tag or role) with the most words, falling back to
    the container with the most paragraph words if that also has an `h1`. `story` is the same, but
    its fallback accepts any heading level. Names are cleared on elements that wrap the article,
    because they describe the whole page.
    """

    tokens: list[Token]
    named: list[NamedElement]
    landmark: range
    story: range


class _Element(NamedTuple):
    name: str = ""
    first_token: int = 0
    is_furniture: bool = False
    in_link: bool = False
    landmark: str = ""
    in_landmark: bool = False
    named: int = 0
    container: int = 0
    block_kind: str = "<body>"


class _Heading(NamedTuple):
    level: int
    container: int
    named: int
    in_landmark: bool


@dataclass
class _PageParser:
    tokens: list[Token] = field(default_factory=list)
    named: list[NamedElement] = field(default_factory=lambda: [NamedElement((), 0)])
    landmarks: list[tuple[str, range]] = field(default_factory=list)
    headings: list[_Heading] = field(default_factory=list)
    # Container start index -> (end index, nearest named element including the container itself).
    containers: dict[int, tuple[int, int]] = field(default_factory=dict)
    stack: list[_Element] = field(default_factory=lambda: [_Element()])
    depths: Counter = field(default_factory=Counter)

    def add_text(self, raw_text: str) -> None:
        text = html.unescape(_LONG_NUMBER.sub("\ufffd", raw_text))
        parent = self.stack[-1]
        self._add(
            "link words" if parent.in_link else f"words in {parent.block_kind}",
            text,
            False,
        )

    def add_tag(self, name: str) -> None:
        self._add(_tag_kind(name), "", name not in INLINE)

    def open(self, name: str, raw_attributes: str) -> None:
        if name not in INLINE and name not in VOID:
            self.close("p")
        if name in CLOSED_BY_SIBLING and self.stack[-1].name == name:
            self.close(name)
        self.add_tag(name)
        if name in VOID or raw_attributes.endswith("/"):
            return
        pairs = (
            _ATTRIBUTE.findall(raw_attributes) if name not in ("html", "body") else ()
        )
        child = self._child(
            name, {key.lower(): value.strip("\"'") for key, value in pairs}
        )
        if name in HEADINGS and not child.is_furniture:
            heading = _Heading(
                int(name[1]), child.container, child.named, child.in_landmark
            )
            self.headings.append(heading)
        self.stack.append(child)
        self.depths[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost open element with this tag name, and any unclosed descendants."""
        depth = self.depths[name]
        while depth and self.depths[name] == depth:
            element, end = self.stack.pop(), len(self.tokens)
            self.depths[element.name] -= 1
            if element.landmark:
                self.landmarks.append(
                    (element.landmark, range(element.first_token, end))
                )
            if element.name not in PARAGRAPH_LEVEL and element.name not in (
                "html",
                "body",
            ):
                self.containers[element.first_token] = end, element.named

    def finish(self) -> Page:
        while len(self.stack) > 1:
            self.close(self.stack[-1].name)
        for wrapper in self._wrappers():
            self.named[wrapper] = self.named[wrapper]._replace(names=())
        word_counts = _prose_word_counts(
            mark_boilerplate(self.tokens, min_content_ratios(self.named, assumed_share))
        )
        landmark = _select_main_landmark(self.landmarks, word_counts) or self._headed(
            word_counts, level=1
        )
        return Page(
            self.tokens,
            self.named,
            landmark,
            landmark or self._headed(word_counts, level=6),
        )

    def _add(self, kind: str, text: str, ends_block: bool) -> None:
        parent = self.stack[-1]
        context = parent.is_furniture, parent.named, parent.container
        self.tokens.append(Token(kind, text, len(text.split()), ends_block, *context))

    def _child(self, name: str, attributes: dict[str, str]) -> _Element:
        parent = self.stack[-1]
        role = attributes.get("role", "").lower()
        landmark = name if name in LANDMARKS else role if role in LANDMARKS else ""
        style = attributes.get("style", "").lower().replace(" ", "")
        is_boilerplate = (
            name in BOILERPLATE_TAGS
            or "hidden" in attributes
            or "display:none" in style
        )
        if names := self._names(name, attributes):
            self.named.append(NamedElement(names, parent.named))
        # Ancestors of `main` are page-level wrappers, so it ignores their names and boilerplate flag.
        is_main = landmark == "main"
        return _Element(
            name,
            first_token=len(self.tokens),
            is_furniture=(parent.is_furniture or is_boilerplate) and not is_main,
            # Headlines often link to their own page, so a link inside an h1 is not link text.
            in_link=parent.in_link or (name == "a" and not self.depths["h1"]),
            landmark=landmark,
            in_landmark=parent.in_landmark or bool(landmark),
            named=0 if is_main else len(self.named) - 1 if names else parent.named,
            container=parent.container if name in PARAGRAPH_LEVEL else len(self.tokens),
            block_kind=parent.block_kind if name in INLINE else _tag_kind(name),
        )

    def _names(self, name: str, attributes: dict[str, str]) -> tuple[str, ...]:
        """Normalize the element's classes, id and role to lowercase, space-separated words.

        The `form` and `header` tags also count as names, as they are no more reliable a signal.
        """
        raw_names = [name] if name in ("form", "header") else []
        # Skip classes inside code (syntax highlighting) and heading ids (they repeat the heading).
        if attributes and not (self.depths["pre"] or self.depths["code"]):
            keys = ("class", "role") if name in HEADINGS else ("class", "id", "role")
            raw_names += " ".join(attributes.get(key, "") for key in keys).split()
        names = (
            " ".join(_WORD_OF_NAME.findall(raw_name)).lower() for raw_name in raw_names
        )
        # A header inside a landmark contains the article's headline, so it is not boilerplate.
        return tuple(
            n for n in names if n and not (self.stack[-1].in_landmark and "header" in n)
        )

    def _wrappers(self) -> set[int]:
        """Find named elements enclosing the headline or, failing that, most or all of the text."""
        word_counts = _prose_word_counts(self.tokens)
        container_words = self._by_container(word_counts)
        total_words = sum(word_counts)

        def is_headline_candidate(heading: _Heading) -> bool:
            # An h2-h6 directly inside a likely boilerplate element is only that element's title.
            named_idx = self.containers.get(heading.container, (0, 0))[1]
            has_own_names = named_idx != self.tokens[heading.container - 1].named
            is_boilerplate = (
                has_own_names
                and min(map(assumed_share, self.named[named_idx].names), default=1)
                < 0.5
            )
            has_enough_prose = 0 < total_words <= 4 * container_words[heading.container]
            if heading.level == 1:
                return heading.in_landmark or has_enough_prose
            return has_enough_prose and not is_boilerplate

        if candidates := list(filter(is_headline_candidate, self.headings)):
            headline = min(
                candidates, key=lambda h: (h.level, -container_words[h.container])
            )
            return self._around(headline.named)
        landmark = (
            _select_main_landmark(self.landmarks, word_counts)
            if len(self.landmarks) == 1
            else range(0)
        )
        if (
            landmark
            and 2 * sum(word_counts[landmark.start : landmark.stop]) >= total_words
        ):
            return self._around(self.tokens[landmark.start].named)
        text_tokens = [token for token in self.tokens if token.words]
        if len({token.container for token in text_tokens}) < 2:
            return set()
        return self._around(text_tokens[0].named) & self._around(text_tokens[-1].named)

    def _around(self, named_idx: int) -> set[int]:
        ancestors = set()
        while named_idx:
            ancestors.add(named_idx)
            named_idx = self.named[named_idx].parent
        return ancestors

    def _by_container(self, word_counts: list[int]) -> Counter:
        """Count the words in each container's own paragraphs, excluding headings."""
        container_words = Counter()
        for token, count in zip(self.tokens, word_counts):
            if count and token.kind != "words in <h>":
                container_words[token.container] += count
        return container_words

    def _headed(self, word_counts: list[int], level: int) -> range:
        """Return the token range of the container with the most words.

        The range is empty unless the container has a heading from h1 through `level` and at least
        a quarter of the page's prose.
        """
        container_words = self._by_container(word_counts)
        with_heading = {
            heading.container for heading in self.headings if heading.level <= level
        }
        for start, max_words in container_words.most_common(1):
            if (
                4 * max_words >= container_words.total()
                and start in with_heading
                and start in self.containers
            ):
                return range(start, self.containers[start][0])
        return range(0)


def parse_page(source: str) -> Page:
    """Tokenize an HTML page, skipping scripts, styles, comments and the title."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP.finditer(source):
        if match.start() > offset:
            parser.add_text(source[offset : match.start()])
        offset = match.end()
        name = (match["name"] or "").lower()
        if match["slash"]:
            parser.close(name)
            parser.add_tag(name)
        elif name:
            parser.open(name, match["attributes"])
    if offset < len(source):
        parser.add_text(source[offset:])
    return parser.finish()


def assumed_share(name: str) -> float:
    """Return a name's prior content ratio: how often an element with that name is main content.

    This applies in the absence of labelled pages. For example, `ad slot` is clearly boilerplate,
    `market share` is ambiguous, and `post` is neutral.
    """
    words = set(name.split())
    if words.isdisjoint(BOILERPLATE_WORDS):
        return 0.5
    return 0.1 if words - BOILERPLATE_WORDS - LAYOUT_WORDS else 0.01


def min_content_ratios(
    elements: list[NamedElement], ratio_fn: Callable[[str], float]
) -> list[float]:
    """Return each element's minimum content ratio over its own names and its ancestors' names."""
    ratios = [1.0]
    for names, parent in elements[1:]:
        ratios.append(min([ratios[parent], *map(ratio_fn, names)]))
    return ratios


def mark_boilerplate(tokens: list[Token], ratios: list[float]) -> list[Token]:
    """Flag tokens as boilerplate where the element's content ratio is below the threshold."""
    return [
        (
            token._replace(is_furniture=True)
            if ratios[token.named] < BOILERPLATE_THRESHOLD
            else token
        )
        for token in tokens
    ]


def _tag_kind(name: str) -> str:
    return (
        "<h>" if name in HEADINGS else f"<{name}>" if name in _KNOWN_TAGS else "<other>"
    )


def _prose_word_counts(tokens: list[Token]) -> list[int]:
    return [
        0 if token.is_furniture or token.kind == "link words" else token.words
        for token in tokens
    ]


def _select_main_landmark(
    landmarks: list[tuple[str, range]], word_counts: list[int]
) -> range:
    """Return the token range of the landmark with the highest weighted word count.

    An `article` is preferred to its enclosing `main` if it has at least a quarter of the words.
    """
    prefix_sums = list(accumulate(word_counts, initial=0))
    best_span, best_score = range(0), 0
    for name, span in landmarks:
        score = (prefix_sums[span.stop] - prefix_sums[span.start]) * (
            4 if name == "article" else 1
        )
        if score > best_score:
            best_span, best_score = span, score
    return best_span


def iter_text_blocks(
    tokens: list[Token], indices: Iterable[int]
) -> Iterator[tuple[str, range]]:
    """Yield the text and token range of each block within `indices`, skipping boilerplate."""
    content_indices = (i for i in indices if not tokens[i].is_furniture)
    for is_break, group in groupby(content_indices, lambda i: tokens[i].ends_block):
        if not is_break:
            block_indices = list(group)
            if text := " ".join("".join(tokens[i].text for i in block_indices).split()):
                yield text, range(block_indices[0], block_indices[-1] + 1)
