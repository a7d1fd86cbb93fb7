"""The pages are made up for the tests."""

import html
import os
import re

import pytest

from tablespoon.llm.main_text import extract_main_text, labelled_tree, main_text

TREE = labelled_tree()
MENU = '<ul class="menu"><li><a href="/a">Home</a></li><li><a href="/b">News &amp; more</a></li></ul>'
ARTICLE = """<h1>A title</h1><p>First <b>bold</b> para&shy;graph with an <a href="x">ordinary link</a> &amp; more
    words in&nbsp;it &lt;b&gt;.<br>Next line.</p><p>Ok.</p><p>The last paragraph has a few more words to read.</p>"""
TEXT = (
    "A title First bold para\xadgraph with an ordinary link & more words in it <b>. Next line. Ok. "
    "The last paragraph has a few more words to read."
)


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav><article>{ARTICLE}</article><footer>&copy; us</footer>",
        f"<body><header>Site name</header>{MENU}<main><div>{ARTICLE}</div></main><aside>Elsewhere today many things happened</aside></body>",
        f'<div id="cookie-notice">We use cookies to make this site work for you.</div><article>{ARTICLE}'
        '<div class="ad">Buy now, it is cheap and very good</div><section id="comments"><p>I liked this long text a lot!</p></section></article>',
        f"<article><script>if (a < b) document.write('<p>no</p>')</script><!-- <p>no</p> -->{ARTICLE}</article><form>Your name <input></form>",
    ],
)
def test_keeps_the_article_only(page):
    assert main_text(page, TREE) == TEXT


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="layout has-sidebar">{MENU}<article>{ARTICLE}</article></div>',
        f'<article class="post comments-open">{ARTICLE}<ol class="comments-list"><li>I liked this text a lot</li></ol></article>',
        f'<div class="header-fixed"><div class="site-header">Our site</div><article>{ARTICLE}</article></div>',
        f'<main class="with-banner">{ARTICLE}</main>',
        f'<form action="/page">{MENU}<article>{ARTICLE}</article></form>',
    ],
)
def test_names_that_only_describe_a_page(page):
    assert main_text(page, TREE) == TEXT


def test_forms_are_told_apart_by_length_and_neighbours():
    """The same two words stay between long paragraphs and go between the fields of a form."""
    long = "many plain words stand in this long paragraph " * 6
    page = f"<form>{MENU}<p>{long}</p><p>Well then.</p><p>{long}</p></form>"
    assert main_text(page, TREE) == f"{long}Well then. {long}".strip()
    assert main_text("<form><p>Your name</p><p>Well then.</p><p>Your address</p></form>", TREE) == ""


def test_tree_asks_for_word_counts_and_neighbours():
    def asked(tree):
        return {tree[0]} | asked(tree[2]) | asked(tree[3]) if isinstance(tree, tuple) else set()

    # Features: words and links of the block before, of the block itself, and of the one after.
    assert 2 in asked(TREE) and asked(TREE) & {0, 1, 4, 5}


def test_page_without_semantic_tags():
    words = "many plain words stand in this long paragraph " * 6
    page = f"<table><tr><td>{MENU}</td><td><p>{words}</p><p>{words}</p></td></tr></table>"
    assert main_text(page, TREE) == " ".join((words * 2).split())


@pytest.mark.parametrize("words, linked", [(20, 2), (6, 3), (10, 4), (150, 20), (60, 30)])
def test_paragraphs_with_links_without_semantic_tags(words, linked):
    paragraph = f'<p>{"plain " * (words - linked)}<a href="x">{"linked " * linked}</a></p>'
    text = " ".join(["plain"] * (words - linked) + ["linked"] * linked)
    links = '<div><a href="/a">Home</a></div><div><a href="/b">All our other news</a></div>'
    assert main_text(f"<body>{links}<div>{paragraph}<p>No link here.</p>{paragraph}</div>{links}</body>", TREE) == f"{text} No link here. {text}"


@pytest.mark.parametrize("page", [None, "", "  ", "<p></p>", "<", "<!--", "<a href='", "<script>x", "<head><title>x"])
def test_pages_without_text(page):
    assert main_text(page, TREE) in ("", "<")


def test_table(spark):
    rows = [(None, None, None), (2**60 + 1, "u", f"<article>{ARTICLE}</article>"), (3, "u", "<p>" * 50_000 + "é" + "<div>" * 50_000)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [tuple(r) for r in got] == [(None, None, "", 0), (2**60 + 1, "u", TEXT, len(TEXT)), (3, "u", "é", 1)]


def test_given_pages_give_their_articles(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    texts = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    for row in pages.collect():
        article = re.search(r"<article>(.*?)(</article>|<footer>|$)", row["html"], re.DOTALL)[1]
        plain = re.sub(r"</?(?:h1|p|b|br)>", " ", article)
        assert texts[row["page_id"]] == " ".join(html.unescape(plain).split())
