"""Tests for main-text extraction on synthetic page layouts and the sample crawl."""

import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, random_prose, stored
from tunesift.llm.extraction.main_text import (
    TokenWeights,
    best_region,
    extract_main_text,
    main_text,
    self_labelled_pages,
)
from tunesift.llm.queries import main_texts
from tunesift.session import create_small_dataframe

FIRST = random_prose(1, 40)
SECOND = random_prose(2, 30)
CHATTER = random_prose(3, 90)
BODY = f"<h1>Big news</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Big news\n\n{FIRST}\n\n{SECOND}\n\nEnd."
LINKS = "<ul>" + "<li><a href='/x'>Other page</a>" * 6 + "</ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><p>{CHATTER}</p></aside></main><footer>(c) us</footer>",
    "class names": f"<div id='topMenu'>{LINKS}</div><div class='cookie-bar'><p>We bake.</p></div>"
    f"<div class='post tag-social'>{BODY}</div><div class='col sidebar'><p>{CHATTER}</p></div>",
    "no hints": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>{LINKS}</div><div>(c) us",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}</table><center>All rights ours</center>",
    "long comments": f"<article>{BODY}<section id='comments'><article><p>{CHATTER}</p></article>"
    "<form><label>Name</label><textarea><p>Type</p></textarea></form></section></article>",
    "unnamed comments": f"<article>{BODY}</article><section><h2>Talk</h2><p>{CHATTER}</section>",
    "teasers": f"<article>{BODY}</article><article><h2>Next</h2><p>{random_prose(4, 25)}</p></article>",
    "advert inside": "<article>"
    + BODY.replace(
        "</p><p>", "</p><div class='ad-slot'><p>Buy now</p></div><p hidden>No<p>", 1
    ),
    "own header": "<article>"
    + BODY.replace("<h1>Big news</h1>", "<header><h1>Big news</h1></header>"),
    "headline above a box": f"<div>{LINKS}</div>"
    + BODY.replace("</h1>", "</h1><div class='content'>")
    + f"</div><div>{LINKS}</div><div>(c) us",
    "headline above an article": BODY.replace("</h1>", "</h1>\n<article>")
    + f"</article><section><h2>Talk</h2><p>{random_prose(4, 25)}</section>",
    "two boxes": f"<div>{LINKS}</div><div class='content'>"
    + BODY.replace("</p><p>", "</p></div><div class='content'><p>", 1)
    + f"</div><div>{LINKS}</div>",
    "form around all": f"<body class='has-sidebar'><form><nav>{LINKS}</nav><div>{BODY}</form>",
    "scripts": f"<TITLE>T</TITLE><script>x = '<p>{CHATTER}</p>'</script><!-- <p>{CHATTER} -->"
    f"<STYLE>p {{}}</STYLE><ARTICLE data-x='a > b'>{BODY}<script>never closed",
}


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    return TokenWeights.fit(
        self_labelled_pages(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    )


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_finds_maximum_subarray(scores):
    start, stop = best_region(scores)
    bounds = range(len(scores) + 1)
    assert sum(scores[start:stop]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout, learned):
    assert main_text(LAYOUTS[layout], TokenWeights()) == ARTICLE
    assert main_text(LAYOUTS[layout], learned) == ARTICLE


def test_keeps_table_and_preceding_text_in_content_containers(learned):
    html = f"<div class='content'><p>{SECOND}</div><div class='content'><p>{FIRST}</p>"
    html += "<table><tr><td>one<td>two</table></div>"
    for weights in (TokenWeights(), learned):
        assert main_text(html, weights) == f"{SECOND}\n\n{FIRST}\n\none\n\ntwo"


def test_decodes_html_entities_once_and_collapses_whitespace():
    html = "<article><p> a&amp;lt;b &#233;&#x41;\n\t<b>c</b><i>d</i>&nbsp;e<br>f < g"
    html += "<ul><li>h<li>i</ul>"
    assert main_text(html, TokenWeights()) == "a&lt;b éA cd e f < g\n\nh\n\ni"


@pytest.mark.parametrize(
    "unit", ["<div>x", "<p><b>x", "<a b='", "<!--", "</i>", "< ", "&#9", "9"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    main_text("&#" + unit * 50_000, TokenWeights())
    assert time.process_time() - start_time < 10


def test_fit_learns_article_elements_from_labels(spark):
    def make_page(seed):
        return f"<div>{random_prose(seed, 20)}</div><hr><blockquote>{random_prose(-seed - 1, 60)}</blockquote>"

    labelled = [(make_page(seed), random_prose(seed, 20)) for seed in range(200)]
    weights = TokenWeights.fit(
        create_small_dataframe(spark, labelled, "html string, text string")
    )
    assert (
        main_text(make_page(999), weights)
        == random_prose(999, 20)
        != main_text(make_page(999), TokenWeights())
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    htmls = [None, "", "<nav>menu</nav>", "plain words", "<p>x</p>", "<p>x</p>"]
    pages_df = create_small_dataframe(
        spark, [(None, x, "old") for x in htmls], "id long, html string, text string"
    )
    for df, expected in (
        (pages_df, ["", "", "", "plain words", "x", "x"]),
        (pages_df.limit(0), []),
    ):
        extracted_df = extract_main_text(df, TokenWeights.fit(self_labelled_pages(df)))
        assert sorted(row.text for row in extracted_df.collect()) == expected


def test_query_extracts_full_article_from_each_sample_page(spark, sample_dir):
    rows = collect_by_id(main_texts(spark, sample_dir), "page_id")
    for page_id, html in stored(sample_dir, "pages", ["page_id", "html"]):
        blocks = re.split(
            "<p>|</p>|</h1>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        )
        expected = "\n\n".join(filter(None, texts))
        assert (rows[page_id]["text"], rows[page_id]["n_chars"]) == (
            expected,
            len(expected),
        )
