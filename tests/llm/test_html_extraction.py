"""Test article extraction on synthetic page layouts and deliberately malformed HTML."""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, read_sample_rows
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tramlake.llm.html_extraction import composite_density, extract_page_text
from tramlake.llm.queries import page_texts

FIRST, SECOND, THIRD, CHATTER = (
    generate_text(n, size) for n, size in enumerate([60, 40, 50, 300])
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE_TEXT = f"Title {FIRST} Yes. {SECOND} {THIRD}"
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(12))
COOKIE_NOTICE = (
    "We use cookies to improve your visit, and by going on you agree to that."
)

LAYOUTS = {
    "semantic tags": f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head>
        <body><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE_HTML}
        <footer>Filed under news</footer></article><section id="comments"><article><p>{CHATTER}</p>
        </article></section></main><aside><p>{CHATTER}</p></aside><footer>{COOKIE_NOTICE}</footer>""",
    "named boxes": f"""<div id="siteHeader">Site</div><div class="cookie-bar">{COOKIE_NOTICE}</div>
        <div class="page has-sidebar"><div class="text">{ARTICLE_HTML}<div class="ad_slot">Buy now</div>
        <form><label>Your name</label><button>Send</button></form></div>
        <div class="comment-list"><p>{CHATTER}</p></div></div>""",
    "unnamed boxes": f"""<div><ul>{LINKS}</ul></div><div>{COOKIE_NOTICE}</div><div><div>{ARTICLE_HTML}
        <ul>{LINKS}</ul></div><div><div><a href=/u/1>Ann</a><p>{generate_text(8, 25)}</p></div>
        <div><a href=/u/2>Bob</a><p>{generate_text(9, 25)}</p></div></div></div><div>{COOKIE_NOTICE}</div>""",
    "long unnamed comments": f"""<div class=c4ad7f>{ARTICLE_HTML}</div><div>
        <div><b>Ann</b><p>{CHATTER}</div><div><a href=/u/2>Bob</a><p>{CHATTER}</div></div>""",
    "a second part after an advert": f"""<div class=x><p>{COOKIE_NOTICE}</div><div class=x><h1>Title</h1>
        <p>{FIRST}<p>Yes.<p>{SECOND}</div><div class=x>Buy</div><div class=x><p>{THIRD}</div>""",
    "a table": f"""<table><tr><td colspan=2>{COOKIE_NOTICE}<tr><td><ul>{LINKS}</ul><td><font>Title
        <br>{FIRST}<br>Yes.<br><br>{SECOND}<br>{THIRD}</font><tr><td>Our rights</table>""",
    "a split article": f"""<ul>{LINKS}</ul><div><h1>Title</h1><div class=part><p>{FIRST}<p>Yes.
        <p>{SECOND}</div><div><a href=x>Buy now</a></div><div class=part><p>{THIRD}</div></div>""",
    "sections": f"""<ul>{LINKS}</ul><div class=post><header><h1>Title</h1></header>
        <section><p>{FIRST}<p>Yes.<p>{SECOND}</section>
        <section><blockquote>{THIRD}</blockquote></section></div>""",
    "boxes as paragraphs": f"""<div>{COOKIE_NOTICE}</div><div><h1>Title</h1><div>{FIRST}</div>
        <div>Yes.</div><div><i>{SECOND}</i> <i>{THIRD}</i>{"<img>" * 30}</div></div>""",
    "a form around everything": f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div></form>",
    "a menu left open": f"<nav><ul>{LINKS}</ul><main>{ARTICLE_HTML}</main>",
    "a teaser as the only article": f"""<div>{ARTICLE_HTML.replace("h1", "h2")}</div>
        <article><h3>Read next</h3><p>{generate_text(7, 15)}</p></article>""",
    "a teaser as the main part": f"<main><p>{generate_text(7, 15)}</p></main><div>{ARTICLE_HTML}</div>",
    "a body beside the article": f"""<article><h1>Title</h1><p>{FIRST}</p></article>
        <div><p>Yes.</p><p>{SECOND}</p><p>{THIRD}</p></div>""",
    "a body beside an article with a header": f"""<main><article><header><h1>Title</h1></header>
        <p>{FIRST}</p></article><div><p>Yes.</p><p>{SECOND}</p><p>{THIRD}</p></div></main>""",
}


def test_composite_density_matches_formula_and_decreases_with_links():
    expected = (
        200 / 4 * log(200 / 50 * 4 / 2) / log(log(200 / 150 * 50 + 0.25 * 200 + e))
    )
    assert composite_density(200, 4, 50, 2, 0.25) == pytest.approx(expected)
    assert composite_density(200, 4, 0, 0, 0.25) > expected
    assert composite_density(200, 4, 200, 4, 0.25) < expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("\ufeffplain\n text", "plain text"),
        (f"<div><ul>{LINKS}</ul></div>", ""),
        (f"<nav>{LINKS}</nav><footer>{COOKIE_NOTICE}</footer>", ""),
        ("<p>un<b>bro</b>ken<br>line</p><p>next</P>last", "unbroken line next last"),
        (
            "<p>&lt;b&gt; &amp;amp; &#x1F600;&nbsp;&eacute &no; 1 < 2",
            "<b> &amp; 😀 é &no; 1 < 2",
        ),
        (
            "<p title='a > b'>x<!-- <p>no -->y<script>'</p>'</SCRIPT >z<![CDATA[no]]>",
            "xyz",
        ),
        (
            "<p>a<span hidden>no</span><i style='display: none'>no</i>b<svg><text>no</svg>",
            "ab",
        ),
        (
            "<b><p>one</b> two</p></div><p>see <a href=x>this</a>.<!-- open",
            "one two see this.",
        ),
        (
            "<div><div><b>Why?</b><p>So.</div><div><b>How?</b><p>Thus.</div>",
            "Why? So. How? Thus.",
        ),
        ("<pre>x <span class=comment># kept</span></pre>", "x # kept"),
        ("<div>before<aside>no</aside>after<a href='", "before after"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_handles_markup_edge_cases(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize("unit", ["<div>w ", "<b>w </i>", "<p>w</p>", "<ul><li>w "])
def test_long_and_deeply_nested_pages_are_not_truncated(unit):
    assert extract_page_text(f"<article>{unit * 20_000}") == " ".join("w" * 20_000)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.from_regex(
        r"(</?(p|a href|b|li|td|h1|nav|main|article|form|br|script)>?|x| |&|')*"
    )
)
def test_normalises_whitespace_for_malformed_html(html):
    assert (text := extract_page_text(html)) == " ".join(text.split())


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for *key, html in read_sample_rows(
        data_dir / "sf0.01", "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((*key, text, len(text)))
    result_df = page_texts(spark, str(data_dir / "sf0.01"))
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(collect_sorted_rows(result_df), expected)
