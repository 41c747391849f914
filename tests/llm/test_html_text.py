"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

from __future__ import annotations

import html
import re
import time

import pyarrow as pa
import pytest

from feedmill.llm import queries
from feedmill.llm.html_text import (
    BlockThresholds,
    BlockLabel,
    extract_main_text,
    reclassify_by_context,
)
from tests.comparison import collect_rows
from tests.llm.made_up import generate_text, stored, table, add_conflicting_columns

FIRST = generate_text(1, 48)
SECOND = generate_text(2, 60)
ASIDE = generate_text(3, 36)
ARTICLE = f"<h1>The title</h1><p>{FIRST}</p><h2>Part two</h2><p>Short.</p><p>{SECOND}</p><p>The end.</p>"
EXPECTED_TEXT = f"The title {FIRST} Part two Short. {SECOND} The end."
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a>" * 5 + "</ul>"
COMMENTS = f"<h3>Comments</h3><div><b>ann</b><p>{ASIDE}</p></div><div><b>bob</b><p>{ASIDE}</p></div>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<section>{COMMENTS}</section></main><aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>",
    "named": f"<div id=header>Site</div><div class='cookieNotice'>{ASIDE}</div><div class='post has-comments'>{ARTICLE}"
    f"<div class=comments>{COMMENTS * 9}</div></div><div class=sidebar><p>{ASIDE * 9}</p></div>",
    "nameless": f"<div class=a>Site</div><div class=b>{LINKS}</div><div class=c>We use cookies on this site.</div>"
    f"<div class=d>{ARTICLE}</div><div class=e>{COMMENTS}</div><div class=f>Imprint</div>",
    "nameless, comments inside": f"<div>{LINKS}</div><div><div>{ARTICLE}</div><div>{COMMENTS}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>Advert</table>",
    "flat": f"<p>Site name</p>{LINKS}{ARTICLE}{LINKS}<p>© 2025 The site. All rights reserved.</p>",
    "form around all": f"<form><div class=sidebar-layout>{LINKS}<div>{ARTICLE}</div></div></form>",
    "article beside a teaser": f"<article><p>Read this too.</p></article><article>{ARTICLE}</article>",
    "furniture inside": "<article>"
    + ARTICLE.replace(
        "<p>Short.</p>",
        f"<div class=ad>{ASIDE}</div><p>Short.</p><form>Mail <input></form>",
    )
    + f"<p hidden>{ASIDE}</p><script>var p = '<p>no</p>';</script><h3>See also</h3>{LINKS}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><body>{LAYOUTS[layout]}</body></html>"
    assert BlockThresholds().main_text(page) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&eacute;&#xE9; &amp;amp;</p>",
            "a&b <p> ééé &amp;",
        ),
        ("<p>un<b>broken</b> \n\t word<br>next<p>more", "unbroken word next more"),
        (
            "<p>See <a href=x>the whole long report</a>.</p>",
            "See the whole long report.",
        ),
        ("</div><p>a < b <!-- no --><![odd[ no ]]> c</b><p>d<a href='cut", "a < b c d"),
        ("<nav>menu</nav>", ""),
    ],
)
def test_handles_html_entities_whitespace_and_malformed_markup(markup, text):
    assert BlockThresholds().main_text(f"<article>{markup}") == text


def test_stop_words_distinguish_prose_from_keyword_lists():
    keywords = "cheap shoes boots sandals " * 15
    assert (
        BlockThresholds().main_text(
            f"<div class=a>{keywords}</div><div class=b>{FIRST}</div>"
        )
        == FIRST
    )


@pytest.mark.parametrize(
    "article", ["<main><p>{}</p></main>", "<div><h1>{}</h1><p>{}</p></div>"]
)
def test_prefers_short_article_over_longer_comment_by_dom_position(article):
    text = BlockThresholds().main_text(
        f"{article.format(*[generate_text(1, 24)] * 2)}<div class=x><p>{generate_text(2, 96)}</p></div>"
    )
    assert text == " ".join([generate_text(1, 24)] * article.count("{}"))


def test_reclassifies_ambiguous_blocks_by_nearest_classified_neighbours():
    good, bad, likely, short, heading = BlockLabel
    labels = [
        short,
        bad,
        likely,
        short,
        bad,
        likely,
        heading,
        good,
        short,
        short,
        good,
        short,
        heading,
        bad,
    ]
    assert (
        reclassify_by_context(labels, edge=good) == [bad] * 5 + [good] * 6 + [bad] * 3
    )


def test_deep_nesting_takes_linear_time():
    page = "<article>" + "<div><b>word " * 20_000 + "</i></p>" * 20_000
    start_time = time.process_time()
    assert BlockThresholds().main_text(page).count("word") == 20_000
    assert time.process_time() - start_time < 10


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in stored(sample_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(queries.page_texts(spark, sample_dir)) == sorted(expected)


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    long_text = generate_text(1, 120_000)
    rows = [(None, None), (1, ""), (2, ARTICLE), (2, ARTICLE), (3, f"<p>{long_text}")]
    pages_df = add_conflicting_columns(
        table(spark, rows, text=pa.int64(), html=pa.string())
    )
    assert sorted(
        text for (text,) in collect_rows(extract_main_text(pages_df), "text")
    ) == sorted(["", "", EXPECTED_TEXT, EXPECTED_TEXT, long_text])
    assert extract_main_text(pages_df.limit(0)).isEmpty()
