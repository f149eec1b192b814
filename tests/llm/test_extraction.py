"""Tests for main-text extraction. All pages are synthetic."""

import random
import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strikewise.llm import extraction
from strikewise.llm.extraction import TokenWeights, max_sum_subarray
from strikewise.llm.markup import iter_text_blocks, parse_page
from tests.llm.corpora import generate_words, table

PAGES_SCHEMA = "html string, main_text string"
LONG_TEXT = "many words " * 30
PLAIN_DIV_REPLACEMENTS = {
    r"<(/?)(?:article|nav|footer|div)[^>]*>": r"<\1div>",
    "<(/?)h1>": r"<\1h2>",
}
LAYOUTS = {
    "ill-named article": {
        "<article>": '<article class="post comments-open sponsored">'
    },
    "wrapper": {
        "(?s)<article>.*</article>": r'<div class="content-sidebar-wrap">\g<0></div>'
    },
    "one form": {"<body>": "<body><form>", "</body>": "</form></body>"},
    "plain divs": PLAIN_DIV_REPLACEMENTS,
}


def generate_non_semantic_page(rng):
    """Return a random page without semantic markup and its expected main text."""

    def generate_text(min_words, max_words):
        return " ".join(generate_words(rng, rng.randrange(min_words, max_words)))

    def generate_links():
        return "".join(
            f'<li><a href="/x">{generate_text(1, 9)}</a></li>' for _ in range(6)
        )

    article = [
        generate_text(2, 6),
        *(generate_text(15, 80) for _ in range(rng.randrange(1, 5))),
        generate_text(1, 3),
    ]
    body = f"<h2>{article[0]}</h2>" + "".join(
        f"<p>{block}</p>" for block in article[1:]
    )
    footer = f"<div><span>{generate_text(4, 12)}</span></div>"
    return (
        f"<ul>{generate_links()}</ul><div>{body}</div><ul>{generate_links()}</ul>{footer}",
        "\n".join(article),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_sum_subarray_matches_brute_force(scores):
    sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[pos] for pos in max_sum_subarray(scores)) == max(sums)


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<article><h1>A &amp; B</h1><p>x\n  <b>y</b>z&#33;<br><p>&lt;p&gt;",
            "A & B\nx yz!\n<p>",
        ),
        (
            '<title>t</title><script>a="</p>"</script><!-- <p>c --><P title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            f"<nav>{LONG_TEXT}</nav><main><p>Short.</p></main><div><p>{LONG_TEXT}</p></div>",
            "Short.",
        ),
        (
            "<article><header><h1>Head</h1></header><p>One.<p class='ad'>Buy<p>Two.</p>"
            f"<aside>{LONG_TEXT}</aside><form>Mail<input></form><p hidden>No</p><p>End.</p>"
            f"<section id=comments><article>{LONG_TEXT}</article></section></article>",
            "Head\nOne.\nTwo.\nEnd.",
        ),
        (
            "<form><div class='has-sidebar'><main><ul><li>a<li>b</ul></main></div></form>",
            "a\nb",
        ),
        (f"<article><p>&#{'9' * 5000}; cut <a href='x", "� cut"),
        ("<div>" * 50_000 + "deep", "deep"),
        (
            "<article><h1><a>Head</a></h1><p>See <a>this</a></p><ul><li><a>Next story</a></ul>",
            "Head\nSee this",
        ),
        ("<footer>Only furniture</footer>", ""),
        (
            f"<form><div role=main><header><h1>Top</h1></header>Body</div></form>{LONG_TEXT}",
            "Top\nBody",
        ),
        (
            f"<div><h1>Head</h1><p>{LONG_TEXT}<p>{LONG_TEXT}<ul><li>a</ul></div><div><p>{LONG_TEXT}</div>",
            f"Head\n{LONG_TEXT.strip()}\n{LONG_TEXT.strip()}\na",
        ),
        (
            f"<div><h1>Site</h1></div><ul><li><a>Home</a></ul><div><p>{LONG_TEXT}</div>",
            LONG_TEXT.strip(),
        ),
        (
            f"<div id=siteHeader>{LONG_TEXT}</div><p>Body</p><div class=commentList>{LONG_TEXT}</div>",
            "Body",
        ),
        (
            '<article><p>At <span class="share-price">9</span> cents<div class="ad-slot">Buy</div>'
            '<table class="market-share"><td>Half</table><section id="related-work">Others',
            "At 9 cents\nHalf\nOthers",
        ),
        (
            "<nav>Home</nav><div class=ad>Buy</div><article><h1></h1></article><footer>Us",
            "",
        ),
        (f"<p>Body</p><div id=comments><h3>Comments</h3><p>{LONG_TEXT}</div>", "Body"),
        (
            f"<form><ul><li><a>Home</a></ul><div>{LONG_TEXT}</div></form>",
            LONG_TEXT.strip(),
        ),
        (
            "<article><h2 id=related-work>Related work</h2><pre>x <i class=comment># y</i></pre>",
            "Related work\nx # y",
        ),
    ],
    ids=lambda text: text[:20],
)
def test_extracts_main_text_from_varied_markup(html, expected):
    assert TokenWeights().main_text(parse_page(html)) == expected


def test_learned_weights_outperform_priors_on_held_out_pages(spark):
    rng = random.Random(13)
    pages = [generate_non_semantic_page(rng) for _ in range(260)]
    invalid_pages = [(None, "text"), ("<p>unlabelled", None), ("<p>other", "mismatch")]
    weights = extraction.fit_token_weights(
        table(spark, pages[:60] + invalid_pages, PAGES_SCHEMA)
    )
    held_out = table(spark, pages[60:], PAGES_SCHEMA)
    learned_matches, prior_matches = (
        extraction.extract_main_text(held_out, model).filter("text = main_text").count()
        for model in (weights, TokenWeights())
    )
    assert learned_matches >= 196 and prior_matches < 100


def test_landmark_labelling_respects_max_pages_and_extraction_preserves_rows(spark):
    semantic_pages = [
        (f"<nav>menu</nav><article>text {n}</article>", f"text {n}") for n in range(40)
    ]
    large_page = "<article>" + "<p>line</p>" * 20_000, "\n".join(["line"] * 20_000)
    pages = table(
        spark,
        [*semantic_pages, semantic_pages[0], large_page, (None, ""), ("", "")],
        PAGES_SCHEMA,
    )
    labelled = extraction.label_by_landmarks(pages, max_pages=10)
    assert (
        labelled.count() == 10
        and labelled.subtract(pages.select(labelled.columns)).isEmpty()
    )
    extracted = extraction.extract_main_text(
        pages, extraction.fit_token_weights(labelled)
    )
    assert extracted.filter("text = main_text").count() == 44


def load_sample_pages(data_dir, layout):
    """Yield each sample page with the layout's replacements applied, and its article text."""
    for html in pq.read_table(f"{data_dir}/pages.parquet")["html"].to_pylist():
        article = html.partition("<article>")[2].partition("</article>")[0]
        lines = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        for pattern, replacement in layout.items():
            html = re.sub(pattern, replacement, html)
        yield html, "\n".join(filter(None, lines))


def fit_self_supervised_weights(spark, pages):
    return extraction.fit_token_weights(
        extraction.label_by_landmarks(table(spark, pages, PAGES_SCHEMA))
    )


def count_exact_matches(weights, pages):
    return sum(weights.main_text(parse_page(html)) == text for html, text in pages)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_articles_across_layouts(spark, medium_data, layout):
    pages = list(load_sample_pages(medium_data, LAYOUTS[layout]))
    assert count_exact_matches(fit_self_supervised_weights(spark, pages), pages) == len(
        pages
    )


def test_self_supervised_weights_generalize_to_pages_without_landmarks(
    spark, medium_data
):
    weights = fit_self_supervised_weights(
        spark, list(load_sample_pages(medium_data, {}))[:100]
    )
    held_out = list(load_sample_pages(medium_data, PLAIN_DIV_REPLACEMENTS))[100:]
    assert not any(parse_page(html).landmark for html, _ in held_out)
    assert count_exact_matches(weights, held_out) == len(held_out)
    assert count_exact_matches(TokenWeights(), held_out) < len(held_out) / 2

    for page in (parse_page(html) for html, _ in held_out if len(html) < 1500):
        scores = weights.scores(page)
        spans = (
            range(start, end) for end in range(len(scores) + 1) for start in range(end)
        )
        best_span = max(spans, key=lambda span: sum(scores[span.start : span.stop]))
        assert weights.main_text(page) == "\n".join(
            text for text, _ in iter_text_blocks(page.tokens, best_span)
        )


def test_training_labels_override_class_name_priors(spark):
    html = "<article><p>Story {0}<p class=outro>Tip us<p class=comment>Our view on {0}</article>"
    pages = [(html.format(i), f"Story {i}\nOur view on {i}") for i in range(30)]
    weights = extraction.fit_token_weights(table(spark, pages[:20], PAGES_SCHEMA))
    assert (
        count_exact_matches(weights, pages[20:]),
        count_exact_matches(TokenWeights(), pages),
    ) == (10, 0)
