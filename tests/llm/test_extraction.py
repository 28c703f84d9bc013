"""Tests for main-text extraction on synthetic pages, with a brute-force check of the min cut."""

import random
from itertools import cycle, islice, product

import numpy as np
import pytest

from feedmill.llm import extraction, queries
from feedmill.llm.html_blocks import parse_text_blocks
from feedmill.llm.min_cut import solve_min_cut
from tests.llm.samples import random_text, with_conflicting_columns
from tests.support import values

PRIOR = np.array(list(extraction.PRIOR_WEIGHTS.values()))
PARAGRAPHS = [
    "The headline",
    random_text(1, 70),
    "Yes.",
    random_text(2, 40),
    "A subheading",
    random_text(3, 90),
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p><h2>{}</h2><p>{}</p>".format(
    *PARAGRAPHS
)
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
BOILERPLATE_HTML = f"<p>{random_text(9, 25)}</p>"
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{random_text(n, 45)}</p></div>" for n in range(10, 18)
)
TEASERS_HTML = "".join(
    f"<article><h3><a href=x>More</a></h3>{BOILERPLATE_HTML}</article>"
    for _ in range(4)
)
POSTS_HTML = "".join(
    f"<article><b>Reader</b><p>{random_text(n, 20 * n)}</p></article>"
    for n in range(9, 13)
)
HEADLINE = ARTICLE_HTML[: ARTICLE_HTML.index("<p>")]
BODY = ARTICLE_HTML[ARTICLE_HTML.index("<p>") :]

LAYOUTS = {
    "semantic tags": f"<header>{BOILERPLATE_HTML}<nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}"
    f"<aside>{BOILERPLATE_HTML}</aside></article><form>{BOILERPLATE_HTML}</form></main><footer>{BOILERPLATE_HTML}</footer>",
    "class names": f'<div id="topMenu">{LINKS_HTML}</div><div class="cookie-notice">{BOILERPLATE_HTML}</div>'
    f'<div class="page has-sidebar"><div class="entry-content">{ARTICLE_HTML}<div class="ad">{BOILERPLATE_HTML}</div>'
    f'</div><section id="comments">{COMMENTS_HTML}</section><div class="sidebar">{BOILERPLATE_HTML}</div></div>',
    "no hints": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>"
    f"<div>{LINKS_HTML}{BOILERPLATE_HTML}</div></div><div>© 2024 A Publisher. All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}<tr><td>Imprint and terms</table>",
    "all in a form": f'<form id="page"><div>{LINKS_HTML}</div><div id="content">{ARTICLE_HTML}</div></form>',
    "comments as articles": f'<article>{ARTICLE_HTML}<div class="comment-list"><article>{BOILERPLATE_HTML}</article>'
    f'</div><p style="display: none">{random_text(8, 50)}</p></article>',
    "teasers beside main": f"<main><div>{ARTICLE_HTML}</div></main><section>{TEASERS_HTML}</section>",
    "teasers beside no hints": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{TEASERS_HTML}</div>",
    "long unnamed comments": f"<article>{ARTICLE_HTML}</article><section><h2>Views</h2>{POSTS_HTML}</section>",
    "nested unnamed comments": f"<article>{ARTICLE_HTML}<section>{POSTS_HTML}</section></article>",
    "comments in main": f"<main><div>{ARTICLE_HTML}</div><div><h3>Readers</h3>{COMMENTS_HTML}</div></main>",
    "unclosed menu": f"<nav>{LINKS_HTML}<main><article>{ARTICLE_HTML}</article></main><footer>{BOILERPLATE_HTML}</footer>",
    "unclosed header": f"<header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_HTML}",
    "layout named for its sidebar": f'<div class="layout-sidebar-right"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{BOILERPLATE_HTML}</div></div>',
    "no hints in a form": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><footer>{BOILERPLATE_HTML}</form>",
    "named headline": f'<div class="post-header">{HEADLINE}</div><div class="post-body">{BODY}',
    "headline before the article": f"<nav>{LINKS_HTML}</nav><main>{HEADLINE}<article>{BODY}</article>",
    "overlay": f'<div id="cookies"><div class="content">{BOILERPLATE_HTML * 3}</div></div><div>{ARTICLE_HTML}</div>',
}


@pytest.fixture(scope="module", params=["prior", "trained"])
def weights(request, spark, generated_dir):
    pages_df = queries.read_table(spark, generated_dir, "pages")
    return PRIOR if request.param == "prior" else extraction.fit_classifier(pages_df)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert (
        extraction.extract_page_text(LAYOUTS[layout], weights).split("\n\n")
        == PARAGRAPHS
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_lists_tables_and_quotes_but_drops_link_lists(weights, tag):
    embedded_html = "<ul><li>salt<li>oil</ul><table><tbody><tr><td>A<td>1</table><blockquote>So be it"
    html = f"<div>{LINKS_HTML}</div><{tag}>{ARTICLE_HTML}{embedded_html}</blockquote>{BOILERPLATE_HTML}{LINKS_HTML}</{tag}><div>© Us"
    expected = [*PARAGRAPHS, "salt", "oil", "A", "1", "So be it", random_text(9, 25)]
    assert extraction.extract_page_text(html, weights).split("\n\n") == expected


@pytest.mark.parametrize("depth", [4, 5, 60, 5000])
def test_extracts_article_at_any_nesting_depth(depth):
    class_names = islice(
        cycle(["sidebar-layout", "widget-area", "widget", "modal"]), depth - 1
    )
    wrappers = "<form>" + "".join(f'<div class="{name}">' for name in class_names)
    html = f'{wrappers}<div>{ARTICLE_HTML}</div><div class="sidebar">{BOILERPLATE_HTML}</div><footer>{BOILERPLATE_HTML}</footer>'
    assert extraction.extract_page_text(html, PRIOR).split("\n\n") == PARAGRAPHS


def test_unwrapping_stops_at_marked_content():
    sidebar = f'<div class="sidebar"><h1>More</h1>{BOILERPLATE_HTML * 20}</div>'
    html = (
        '<div class="widget">' * 6
        + f'<div class="content">{ARTICLE_HTML}</div>{sidebar}'
    )
    assert extraction.extract_page_text(html, PRIOR).split("\n\n") == PARAGRAPHS


def test_unwraps_unclosed_nav_before_enclosing_form():
    html = f'<form><div class="content">{BOILERPLATE_HTML}<nav>{LINKS_HTML}<div>{ARTICLE_HTML}'
    assert extraction.extract_page_text(html, PRIOR).endswith("\n\n".join(PARAGRAPHS))


def test_boilerplate_only_page_returns_empty_text():
    html = f"<header><h1>A Publisher</h1></header><article></article><footer>{BOILERPLATE_HTML * 3}</footer>"
    assert extraction.extract_page_text(html, PRIOR) == ""


def test_pairwise_smoothing_keeps_block_with_negative_score():
    html = f"<div>{random_text(1, 80)}</div><div><a href=x>See</a></div><div>{random_text(2, 80)}</div>"
    assert (np.array(extraction._extract_features(parse_text_blocks(html))) @ PRIOR)[
        1
    ] < 0
    assert "See" in extraction.extract_page_text(html, PRIOR)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("a &amp;lt; &#233;&eacute\n\t b<BR>c<b>d</b>", ["a &lt; éé b cd"]),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul></span></div>e", ["a", "b", "c", "d", "e"]),
        ("<svg/>a<button>b</button><p hidden>c<p>d<script>never closed", ["a", "d"]),
        ("<" * 50_000, ["<" * 50_000]),
        ('<a x="' * 50_000, []),
    ],
    ids=range(6),
)
def test_parses_blocks_from_malformed_html(html, expected):
    assert [block.text for block in parse_text_blocks(html)] == expected


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    scores = [rng.randint(-9, 9) for _ in range(9)]
    edges = [(*rng.sample(range(9), 2), rng.randint(0, 6)) for _ in range(14)]

    def cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if label != (score > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(solve_min_cut(scores, edges)) == min(
        product([False, True], repeat=9), key=cost
    )


def test_handles_edge_case_pages(spark):
    nested_html = "<article>" + "<div><p>word and word</p>" * 20_000
    rows = [
        (1, None, None),
        (None, "", ""),
        *[(2, "u", ARTICLE_HTML)] * 2,
        (3, "u", nested_html),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    result_df = extraction.extract_main_text(
        with_conflicting_columns(pages_df.withColumn("text", pages_df.url))
    )
    expected = [
        (None, 0),
        (1, 0),
        *[(2, len("\n\n".join(PARAGRAPHS)))] * 2,
        (3, 15 * 20_000 - 2),
    ]
    assert values(result_df, "page_id", "n_chars") == expected
    assert values(extraction.extract_main_text(pages_df.limit(0))) == []
