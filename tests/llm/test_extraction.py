"""Tests for main text extraction using a minimum cut. All pages are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, with_clashing_columns
from tests.support import assert_rows
from tillroll.llm.extraction import BlockModel, extract_main_text, extract_page_text
from tillroll.llm.min_cut import min_cut_labels
from tillroll.runtime import create_small_frame

FIRST = generate_text(60, 1)
SECOND = generate_text(45, 2)
OTHER = generate_text(50, 3)
BODY = f"<h1>Head line</h1><p>{FIRST}<p>Short.<p>{SECOND}"
ARTICLE = f"Head line {FIRST} Short. {SECOND}"
LINKS = "<ul>" + "<li><a href=/x>Some other page</a>" * 4 + "</ul>"


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_optimal_labels(gains, edges):
    def objective(labels):
        cut_cost = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(
            gain for gain, selected in zip(gains, labels) if selected
        ) - cut_cost, -sum(labels)

    assert tuple(min_cut_labels(gains, edges)) == max(
        product([False, True], repeat=7), key=objective
    )


PAGES = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside><article><p>{OTHER}</article></aside><footer>{OTHER}</footer>",
    "class names": f"<div id=cookieNotice>{OTHER}</div><div class='post-body'>{BODY}</div>"
    f"<div class=comments>{f'<div><p>{OTHER}</div>' * 9}</div>",
    "no names": f"<div>{LINKS}</div><div><div>{BODY}</div><div><h3>More</h3>{LINKS}</div></div><div>{OTHER}</div>",
    "nameless comments": f"<div><div>{BODY}</div><div>{f'<div><b>Sam</b><p>{OTHER}</div>' * 9}</div></div>",
    "layout table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td colspan=2>All rights reserved</table>",
    "furniture within": f"<main><h1>Head line</h1><p>{FIRST}<div class=ad>{OTHER}</div><p>Short."
    f"<form><label>Mail</label><input><button>Go</button></form><p>{SECOND}{LINKS}</main>",
    "own header": f"<article><header><h1>Head line</h1><p>By nobody</header><p>{FIRST}<p>Short.<p>{SECOND}</article>",
    "headline beside the text": f"<div><h1>Head line</h1><div><p>{FIRST}<p>Short.<p>{SECOND}</div></div>{LINKS}",
    "sections": f"<main><h1>Head line</h1><section><p>{FIRST}</section><section><p>Short.<p>{SECOND}</section></main>",
    "misleading wrappers": f"<body class=sidebar><form><div class=with-sidebar>{LINKS}<div>{BODY}</div></div></form>",
    "unseen text": f"<title>{OTHER}</title><style>p{{}}</style><article><script>a='</p>'</script><!-- {OTHER} -->"
    f"<p hidden>{OTHER}</p>{BODY}<span style='display: none'>{OTHER}</span><![if odd]></article>",
    "lines in one box": f"<div>{LINKS}</div><div>Head line<br>{FIRST}<br>Short.<br>{SECOND}</div><div>© 2031</div>",
    "divisions as paragraphs": "<div><h1>Head line</h1>"
    + "".join(
        f"<div class=post-text>{text}</div>" for text in (FIRST, "Short.", SECOND)
    )
    + f"</div><div class=cookiebar>{OTHER}</div><div>© 2031</div>",
    "site name": f"<div id=main><header><h1>Site</h1></header><div>{BODY}</div></div>",
    "bare paragraphs": BODY,
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    assert extract_page_text(PAGES[name]) == ARTICLE


def test_normalizes_html_entities_whitespace_and_inline_markup():
    html = "<article><p> A&amp;B \n\t caf&eacute; &#x1F600;&lt;p&gt; un<b>broken</i> one<br>two&nbsp;three </article>"
    assert extract_page_text(html) == "A&B café 😀<p> unbroken one two three"


def test_smoothing_keeps_link_block_rejected_by_classifier():
    html = f"<article><p>{FIRST}<p><a href=/x>the full report</a><p>{SECOND}</article>"
    assert extract_page_text(html) == f"{FIRST} the full report {SECOND}"
    assert (
        extract_page_text(html, BlockModel(adjacency=0, kinship=0))
        == f"{FIRST} {SECOND}"
    )


TAGS = [
    "p",
    "div",
    "li",
    "td",
    "tr",
    "a href=x",
    "svg",
    "button",
    "h1",
    "header",
    "article",
    "p hidden",
    "script",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{end}{tag}>" for tag in TAGS for end in ("", "/")),
                "x",
                "<",
                "&#",
                "<![",
            ]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("plain 😀", "plain 😀"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            "<article>" + "<p>long line<p><a href=x>link</a>" * 10_000,
            " ".join(["long line link"] * 10_000)[:-5],
        ),
    ] * 2
    pages_df = create_small_frame(
        spark,
        [(None, None, html) for html, _ in cases],
        "page_id long, url string, html string",
    )
    assert_rows(
        extract_main_text(with_clashing_columns(pages_df)),
        [(None, None, text, len(text)) for _, text in cases],
    )
    assert_rows(extract_main_text(pages_df.limit(0)), [])
