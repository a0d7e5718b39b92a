"""Tests for tree model inference and main text extraction from synthetic HTML pages."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from ridgebeam.llm import html_extraction, html_tree
from ridgebeam.llm.html_layouts import layout_page
from ridgebeam.llm.tree_model import N_STATES, TreeModel, Trees
from ridgebeam.runtime import create_small_dataframe
from tests.llm.support import collect_by_id, with_conflicting_columns

FIRST_PARAGRAPH = "The river rose by a metre overnight, and the lower meadows were under water by dawn."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, while the council opened the school as a shelter."
READER_COMMENT = "I have lived here for thirty years and never saw anything like it, not even last spring."
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport")
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>No one was hurt.<p>{SECOND_PARAGRAPH}"
)
EXPECTED_MAIN_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nNo one was hurt.\n{SECOND_PARAGRAPH}"
PAGES = [
    f"<header><h1>Valley Post</h1><nav><ul>{MENU_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}"
    f"<aside>Buy boots today</aside><section id=comments><p>{READER_COMMENT}</section></article></main>"
    "<form><p>Sign up for our letter<input></form><footer>&copy; Valley Post</footer>",
    f"<div class=cookieBar>Cookies?<button>OK</button></div><div id=nav><ul>{MENU_HTML}</ul></div>"
    f"<div class=post>{ARTICLE_HTML}</div><div class=comment-list><p>{READER_COMMENT * 4}</div>"
    f"<div class=sidebar><p>{READER_COMMENT}</div>",
    f"<div><ul>{MENU_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>&copy; Valley Post</div>",
    f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}</table>",
    f"<html><body>{ARTICLE_HTML}",
    f"<article>{ARTICLE_HTML}<span class=ad>Buy boots</span></article><div>{f'<p>{READER_COMMENT}' * 20}</div>",
    "<div id=header><h1>Valley Post</h1></div>"
    f"<div class='post category-social'>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
    "<div>" * 3000 + f"<article>{ARTICLE_HTML}",
    f"<article class='post comments-open'>{ARTICLE_HTML}</article><div id=comments>{f'<p>{READER_COMMENT}' * 9}",
    f"<site-header>Valley Post</site-header><app-nav><a href=/>Home</a></app-nav><x-app>{ARTICLE_HTML}</p>"
    "</x-app><cookie-banner>We use cookies.</cookie-banner><site-footer>Imprint</site-footer>",
    f"<div itemscope>{ARTICLE_HTML}<div itemprop=comment><p>{READER_COMMENT}</div></div>",
    f"<article>{ARTICLE_HTML}<div aria-label=Advertisement><p>Buy the best boots today</div></article>",
    "<main><div class=article-banner>"
    + ARTICLE_HTML.replace("</h1>", "</h1></div><div class=text>"),
    f"<article>{ARTICLE_HTML}</p><span class=share-buttons><a href=/x>Share this</a></span></article>",
    "<article>"
    + ARTICLE_HTML.replace(
        "No one", "<span class=comment>No</span> <x-share>one</x-share>"
    ),
    f"<div id=main>{ARTICLE_HTML}</div><div id=rightsidebar><p>{READER_COMMENT * 3}</div>"
    f"<div id=commentlist><p>{READER_COMMENT * 4}</div>",
]


@pytest.fixture(scope="module")
def model(spark):
    return html_extraction.fit(html_extraction.generate_layout_pages(spark))


def blocks(html):
    return [node.text for node in html_tree.parse(html) if node.text]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(17)
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    trees = Trees(parent, depth, rng.integers(0, 2, 7), rng.integers(0, 5, (7, 2)))
    model = TreeModel(
        rng.normal(size=(5, N_STATES)), rng.normal(size=(2, N_STATES, N_STATES))
    )
    node_scores = model.nodes[trees.cells].sum(axis=1)
    weights = np.zeros((7, N_STATES))
    for states in map(np.array, product(range(N_STATES), repeat=7)):
        edge_scores = model.edges[trees.role, states[parent], states][depth > 0]
        weights[np.arange(7), states] += np.exp(
            node_scores[np.arange(7), states].sum() + edge_scores.sum()
        )
    marginals, _, log_partition = model.infer(trees)
    assert marginals == pytest.approx(weights / weights[0].sum())
    assert log_partition == pytest.approx(np.log(weights[0].sum()))


def test_parse_decodes_entities_and_strips_whitespace_and_markup():
    html = (
        '<title>t</title><script>var p = "</p>";</script><style>p{}</style><!-- note -->'
        "<p> a&amp;<b>b\n\tc</b>&nbsp;&#x1F600;&lt;i&gt; <p><b>d<br>e<div hidden><p>f</div>"
        '<span style="display: none">g</span><![odd[x]]><ul><li>h<li>1 < 2</ul></b>i<a href="cut'
    )
    assert blocks(html) == ["a&b c 😀<i>", "d", "e", "h", "1 < 2", "i"]


def test_extracts_article_across_page_layouts(spark, model):
    long_html = (
        f"<nav><ul>{MENU_HTML}</ul></nav><article>{ARTICLE_HTML}"
        + f"<p>{FIRST_PARAGRAPH}" * 5000
    )
    htmls = [*PAGES, PAGES[0], long_html, None, "", f"<nav><ul>{MENU_HTML}</ul></nav>"]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, enumerate(htmls), "doc_id long, html string")
    )
    expected = [EXPECTED_MAIN_TEXT] * (len(PAGES) + 1) + [
        EXPECTED_MAIN_TEXT + f"\n{FIRST_PARAGRAPH}" * 5000,
        "",
        "",
        "",
    ]
    extracted_df = html_extraction.extract(
        pages_df.withColumn("text", pages_df.id), model
    )
    assert collect_by_id(extracted_df, "text") == expected


def test_held_out_layouts_are_extracted_accurately(model):
    htmls, expected = zip(*map(layout_page, range(10_000, 10_300)))
    actual = html_extraction.extract_main_texts(model, htmls)
    actual, expected = (
        set("\n".join(texts).split("\n")) for texts in (actual, expected)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_training_labels_determine_extracted_content(spark):
    html = f"<article><p>{FIRST_PARAGRAPH}</article><aside><p>{READER_COMMENT}</aside>"
    rows = [(html, READER_COMMENT), (html, READER_COMMENT), (None, ""), (html, None)]
    trained_model = html_extraction.fit(
        create_small_dataframe(spark, rows, "html string, text string")
    )
    assert html_extraction.extract_main_texts(trained_model, [html]) == [READER_COMMENT]
    labeled_df = html_extraction.label_by_markup(
        create_small_dataframe(spark, zip(PAGES[:3]), "html string")
    )
    assert [tuple(row) for row in labeled_df.collect()] == [
        (PAGES[0], EXPECTED_MAIN_TEXT)
    ]
