"""Tests for HTML main content extraction and boilerplate removal. All pages are synthetic."""

import html
import math
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellkpi.llm import jobs
from cellkpi.llm.html_extraction import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from cellkpi.runtime.local import create_local_dataframe
from tests.llm.corpus import to_multiset, generate_prose

ARTICLE_TEXTS = [
    generate_prose(1, 80),
    "Short.",
    generate_prose(2, 60),
    generate_prose(3, 70),
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in ARTICLE_TEXTS)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
ASIDE = f"<p>{generate_prose(4, 12)}</p>"
COMMENTS = "".join(
    f"<article><p>{generate_prose(seed, 150)}</p></article>" for seed in range(5, 9)
)
FRAGMENTS = [
    *'<>&" x',
    "<a href=x>",
    *"<p> </p> </a> <nav> <article> <li> <h1> <svg> <br>".split(),
]

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>
        <h1>Title</h1></header>{PARAGRAPHS}<footer>Tags</footer></article><aside>{ASIDE}</aside>
        <section id="comments">{COMMENTS}</section></main><form>{ASIDE}</form>""",
    "class names": f"""<div class="cookieBanner">{ASIDE}</div><div class="page has-sidebar">
        <div class="post"><h1>Title</h1><div class="ad-slot">{ASIDE}</div>{PARAGRAPHS}</div>
        <div id="sidebar">{ASIDE}</div></div>""",
    "no marks": f"""<div class="a">{LINKS}</div><div class="b"><h1>Title</h1><div class="c">
        {PARAGRAPHS}{LINKS}</div><div class="d">{ASIDE}{LINKS}</div></div><div>{ASIDE}</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{"<br><br>".join(ARTICLE_TEXTS)}
        <tr><td>{ASIDE}{LINKS}</table>""",
    "split story": f"""<div>{LINKS}</div><h1>Title</h1><div class="x"><p>{ARTICLE_TEXTS[0]}</div>
        <div class="y">Read also{LINKS}</div><div class="x"><p>{ARTICLE_TEXTS[1]}</div>
        <div class="x"><p>{ARTICLE_TEXTS[2]}<p>{ARTICLE_TEXTS[3]}</div>""",
    "sections": f"""<div>{LINKS}{ASIDE}</div><article><h1>Title</h1><section><p>{ARTICLE_TEXTS[0]}</section>
        <blockquote>{ARTICLE_TEXTS[1]}</blockquote><section><p>{ARTICLE_TEXTS[2]}<p>{ARTICLE_TEXTS[3]}</section>
        </article>""",
    "misleading class": f"""<article class="post tag-social"><h1>Title</h1>{PARAGRAPHS}</article>
        <div id="replies">{COMMENTS}</div>""",
    "form around all": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{PARAGRAPHS}</div></form>",
    "bare": f"<h1>Title</h1>{PARAGRAPHS}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    page = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert extract_page_text(page).split("\n") == ["Title", *ARTICLE_TEXTS]


@pytest.mark.parametrize("wrapper", ["{}", "<div>{}</div>"])
def test_keeps_lead_and_closing_paragraphs_around_long_body(wrapper):
    lead, *body, closing = (generate_prose(seed, 60) for seed in range(12))
    body_html = wrapper.format('<div class="text"><p>' + "<p>".join(body) + "</div>")
    article_html = f'<h1>Title</h1><p>{lead}</p>{body_html}<p class="promo">{lead}</p><p>{closing}</p>'
    page = f"<div>{LINKS}</div><div>{article_html}{LINKS}</div><div>{ASIDE}</div>"
    assert extract_page_text(page).split("\n") == ["Title", lead, *body, closing]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a&amp;b&nbsp;&#233;&#x1F600;\n\t&lt;i&gt; </p>", "a&b é😀 <i>"),
        (
            "<P>un<B>broken</B> <a href='>'>link</a> 1 < 2<p>next",
            "unbroken link 1 < 2\nnext",
        ),
        ("<p>a<script>'</p>x'</script><!-- <p>y --><style>z</style>b", "ab"),
        ("<p>a <button>Go</button><svg><text>x</text></svg>b<button>x<p>c", "a b\nc"),
        ("<p hidden>x</p><p style='display: none'>y</p><p>z</p>", "z"),
        ('</div></p>a<![odd x]>b<?php y ?><img alt="', "ab"),
        ("<nav>only furniture</nav>", ""),
        ("&#" + "9" * 5_000 + "; &#" + "0" * 5_000 + "65;", "� A"),
    ],
    ids=range(8),
)
def test_extracted_text_matches_browser_rendering(page, text):
    assert extract_page_text(page) == text


def test_density_matches_formula_and_decreases_with_links():
    expected = (
        100
        / 4
        * math.log(100 / 20 * 4 / 2, math.log(100 / 80 * 20 + 0.1 * 100 + math.e))
    )
    assert composite_density(100, 20, 4, 2, 0.1) == pytest.approx(expected)
    assert (
        composite_density(100, 0, 4, 0, 0.1)
        > expected
        > composite_density(100, 100, 4, 4, 0.1)
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_does_not_raise(fragments):
    assert all(
        line == line.strip()
        for line in extract_page_text("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a ", "<!--", '<p a="', "</div>", "<li><ul>", "<p a= "]
)
def test_large_malformed_pages_parse_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_extracts_exact_article_text_from_sample_pages(spark, medium_data):
    expected = []
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(jobs.page_texts(spark, medium_data)) == to_multiset(expected)


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(1, None, None, "x"), (None, "u", "", "x"), *[(2, "u", "<p>a", "x")] * 2]
    pages = create_local_dataframe(
        spark, rows, "page_id long, url string, html string, text string"
    )
    expected = [(1, None, ""), (None, "u", ""), (2, "u", "a"), (2, "u", "a")]
    assert to_multiset(extract_main_text(pages)) == to_multiset(expected)
    assert extract_main_text(pages.limit(0)).isEmpty()
