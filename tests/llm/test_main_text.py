"""Page extraction: lenient parsing, exact marginals, held-out accuracy and hand-written pages."""

from __future__ import annotations

from itertools import product
from math import exp

import pytest

from orbitledger.llm import main_text
from orbitledger.llm.page_examples import example_pages
from orbitledger.llm.page_tree import parse_page


@pytest.fixture(scope="module")
def model():
    return main_text.fit_main_text()


def _all_text(html: str) -> str:
    page = parse_page(html)
    return page.text_of([True] * len(page.blocks))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<b>b</b>c</p><p>d", "abc d"),
        ("a<br>b<hr>c", "a b c"),
        ("<ul><li>a<li>b</ul>c", "a b c"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
        ("<p>&lt;b&gt; &amp;amp; &eacute;&#233;&nbsp;x&am", "<b> &amp; éé x&am"),
        ("a<!-- <p>no --> b<!doctype html><? no ?>c", "a bc"),
        ("<script>var t='</p><p>no';</script>a<STYLE>no</STYLE >b", "ab"),
        ('<p title="a > b" class=\'c\'>x</p></div></b>y', "x y"),
        ('a<a href="cut off', "a"),
        ("a<script>cut off", "a"),
        ("1 < 2 <3", "1 < 2 <3"),
        ('<p>a<svg class="icon"/>b<svg/>c</p><p>d<svg><path d="M0"/>no</svg>e', "abc de"),
        ("a<svg href=/icons/>no</svg>b<svg href= x/>no</svg>c", "abc"),
        ("<p>if <math><mi>x</mi><mspace/><mo>=</mo><mn>2</mn><annotation>no</annotation></math> then<math/> so</p>", "if x=2 then so"),
        ("", ""),
    ],
)
def test_text_is_read_as_browsers_show_it(html, text):
    assert _all_text(html) == text


def test_long_pages_of_unclosed_tags_are_read_in_one_pass():
    for tag in ("div", "b", "p", "li", "td"):
        assert len(_all_text(f"<{tag}>x</i>" * 50_000)) >= 50_000
    assert _all_text("<" * 50_000 + " a") == "<" * 50_000 + " a"
    assert _all_text('<a href="' + "<b " * 50_000) == ""


def test_probabilities_equal_summing_over_all_labellings(model):
    page = parse_page('<div class="page"><nav><p>a b</p></nav><article><h1>T</h1><p>Some text here.</p></article></div>')
    scores = [sum(model.signs.get(s, 0.0) for s in main_text.signs_of(b)) for b in page.blocks]
    total, yes = 0.0, [0.0] * len(page.blocks)
    for labels in product((0, 1), repeat=len(page.blocks)):
        value = sum(s for s, k in zip(scores, labels) if k)
        value += sum(model.together[labels[b.parent]][k] for b, k in zip(page.blocks[1:], labels[1:]))
        total += exp(value)
        for n, k in enumerate(labels):
            yes[n] += k * exp(value)
    assert model.beliefs(page)[0] == pytest.approx([y / total for y in yes], abs=1e-9)


def test_blocks_of_unseen_pages_are_told_apart(model):
    right = total = 0
    for html in example_pages(100, seed=99):
        page = parse_page(html)
        for block, label, chance in zip(page.blocks, main_text._labels(page), model.beliefs(page)[0]):
            if block.chars:
                right, total = right + ((chance >= 0.5) == label), total + 1
    assert right / total > 0.97


# Made up for the test: a page in plain divs, and one with parts inside the article.
PLAIN = """<html><head><title>no</title></head><body><div id="top-menu"><a href="/">Home</a> <a href="/b">News</a></div>
<div class="post-content"><h2>The harbour in winter</h2><p>Ships came in slowly that morning. Nobody was waiting for them.</p>
<p>By noon the market had <i>closed</i>, and the river was quiet again.</p></div>
<div class="cookie-notice">We use cookies. <a href="/c">More</a></div><div class="comments"><p>Great story, thank you! I liked it a lot.</p></div>
<div id="footer">All rights reserved.</div></body></html>"""
NESTED = """<body><header><a href="/">Site</a></header><article><h1>Stone bridges</h1><p>Most of them were built by hand. They still stand.</p>
<aside class="related"><a href="/1">More bridges</a> <a href="/2">More stones</a></aside><p>The oldest one crosses a small river in the north.</p>
<section id="comments"><h3>Comments</h3><div>I have been there. It is lovely.</div></section></article><form>Search <input></form></body>"""


def test_hand_written_pages(model):
    assert model.extract(PLAIN) == (
        "The harbour in winter Ships came in slowly that morning. Nobody was waiting for them. "
        "By noon the market had closed, and the river was quiet again."
    )
    assert model.extract(NESTED) == (
        "Stone bridges Most of them were built by hand. They still stand. The oldest one crosses a small river in the north."
    )


S = "Most of the old stone bridges in the north were built by hand many years ago."
MENU, FOOTER = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>', "<footer>All rights reserved.</footer>"


@pytest.mark.parametrize(
    ("article", "text"),
    [
        (f'<article><p>{S}</p><p><a href="/x">A second paragraph that is wholly a link.</a></p></article>', f"{S} A second paragraph that is wholly a link."),
        ("<article><header><h1>Stone bridges</h1></header><p>They still stand. Nobody knows why.</p><footer>Filed under stones</footer></article>",
         "They still stand. Nobody knows why."),
        ("<article><p>It rained.</p><button>Like</button><form><label>Mail</label><input><button>Send</button></form></article>", "It rained."),
        (f'<main><h1>Bridges</h1><p>{S}</p><ul><li><a href="/a">The northern bridge</a></li><li><a href="/b">The other one</a></li></ul></main>',
         f"Bridges {S} The northern bridge The other one"),
        (f'<article><div class="message">{S}</div><div class="more">{S}</div></article>', f"{S} {S}"),
        (f"<article><p>{S}</p><p>{S}</p><button>Share</button></article>", f"{S} {S}"),
    ],
)
def test_articles_stay_whole(model, article, text):
    for page in (article, f"<body>{MENU}{article}{FOOTER}</body>", f'<div class="wrapper">{MENU}{article}<aside><h3>Related</h3></aside></div>{FOOTER}'):
        assert model.extract(page) == text


def test_odd_rows(spark, model):
    rows = [(1, "u", None), (2, None, ""), (None, "u", PLAIN), (3, "u", PLAIN), (3, "u", PLAIN), (4, "u", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, text string")
    got = main_text.extract_pages(pages, model).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.text for r in got}[1] == ""
    assert main_text.extract_pages(pages.limit(0), model).count() == 0
