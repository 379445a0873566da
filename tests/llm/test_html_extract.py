from __future__ import annotations

import pytest

from tablewright.llm.html_extract import BoostedTrees, PageTree, main_texts, train_page_model

# Made-up pages for the tests.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><header><h2>Site</h2></header><nav><ul><li><a href="/a">One</a>
<li><a href="/b">Two</a></ul></nav><div class="cookie-notice"><p>We use cookies, and so on.</p></div><{tag}><h1>Heading {n}</h1><p>First   paragraph &amp; more,
with <b>bold <i>text</i><br>and a second line. It goes on for a while, as prose does.<p>Another one, of {n} words or so. It ends here.</p>{extra}</{end}>
<aside class="sidebar"><p>Other stories</p></aside><footer>&copy; Imprint</footer></body></html>"""
WANT = "Heading {n}\nFirst paragraph & more, with bold text and a second line. It goes on for a while, as prose does.\nAnother one, of {n} words or so. It ends here."


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(n, f"http://x/{n}", PAGE.format(n=n, tag="article", end="article", extra=""), "mine") for n in range(60)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string")


@pytest.fixture(scope="module")
def model(pages):
    return train_page_model(pages)


def test_article_is_found_without_its_surroundings(pages, model):
    assert {r.page_id: r.text for r in main_texts(pages, model).collect()} == {n: WANT.format(n=n) for n in range(60)}


def test_unmarked_article_and_comments_inside(spark, model):
    extra = '<div class="comments"><p>Reader: I liked this one, thanks a lot.</p></div><form><p>Subscribe</p></form>'
    rows = [(1, None, PAGE.format(n=7, tag='div class="x"', end="div", extra=extra)), (2, None, None), (3, None, ""), (4, None, "<p>a</div></p></p><td>&bogus; &#0;<"), (5, None, PAGE.format(n=7, tag="article", end="article", extra=extra))]
    got = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()}
    assert got[1].text == got[5].text == WANT.format(n=7)
    assert (got[2].text, got[2].n_chars, got[3].text) == ("", 0, "")
    assert len(got) == 5


def test_article_body_attributes_and_repeated_pages_teach_alike(spark, pages):
    """Pages that only name their article's body by an attribute, all of them copies of one page."""
    html = PAGE.format(n=3, tag='div itemprop="articleBody"', end="div", extra="")
    copies = spark.createDataFrame([(n, None, html) for n in range(200)], "page_id long, url string, html string")
    model = train_page_model(copies, max_pages=50)
    assert model.trees and train_page_model(copies.repartition(7), max_pages=50).trees
    assert {r.text for r in main_texts(copies, model).collect()} == {WANT.format(n=3)}


def test_empty_tables(pages):
    model = train_page_model(pages.limit(0))
    assert model == BoostedTrees([])
    assert main_texts(pages.limit(0), model).count() == 0
    assert main_texts(pages.where("page_id = 3"), model).first().text == WANT.format(n=3)


def test_very_long_and_deep_pages():
    nodes = PageTree("<div>" * 3000 + "word " * 100_000).nodes
    assert len(nodes) == 3002 and len("".join(nodes[-1].parts)) == 500_000


@pytest.mark.parametrize(
    ("html", "shown"),
    [
        ("<html><head><title>T</title><meta name=a><body><p>One", ["One"]),
        ("<head><title>T</title><link rel=x><p>One", ["One"]),
        ("<head><style>p {}</style>One", ["One"]),
        ("<div><datalist><option>A<option>B</datalist><p>One</div><p>Two", ["One", "Two"]),
        ("<select><optgroup><option>A<option>B</select><p>One", ["One"]),
        ("<div><option>A<option>B</div><p>One", ["One"]),
        ("<div><button>A<div>B</div>C</button>One</div>", ["One"]),
        ("<div><svg><svg><path></svg><text>A</text></svg>One</div>", ["One"]),
        ("<div><noscript><p>A</div><noscript>B</noscript>One</div>", ["One"]),
    ],
)
def test_hidden_elements_end_without_their_end_tags(html, shown):
    assert ["".join(node.parts) for node in PageTree(html).nodes if node.parts] == shown
