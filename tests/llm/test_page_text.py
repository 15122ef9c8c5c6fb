from __future__ import annotations

import pytest

from fraudlens.llm.labelled_pages import LABELLED_PAGES
from fraudlens.llm.page_text import extract_main_text, main_text, page_blocks, train_tree

TREE = train_tree()
# Invented pages.
ARTICLE = (
    "<html><head><title>T</title><script>var a='</p><p>x';</script></head><body><nav><a href='/'>Home</a></nav>"
    "<div class=\"ad banner\">Buy &lt;now&gt;!</div><article><header><h1>Caf&eacute; &amp;\n bar</h1></header><!-- <p>no</p> -->"
    "<p title='a > b'>One <b>bold</b>&nbsp;word<br>and more.<p>Ti.</article><section class='comments'><p>First!</p></section>"
    "<footer>&copy; us</footer></body></html>")


def test_article_is_all_that_is_left():
    assert main_text(ARTICLE, TREE) == "Café & bar\n\nOne bold word and more.\n\nTi."


def test_tree_knows_its_training_pages():
    for page, main in LABELLED_PAGES:
        blocks = page_blocks(page)
        assert main_text(page, TREE) == "\n\n".join(blocks[i].text for i in main)


@pytest.mark.parametrize("page", [None, "", "   ", "<", "<p", "<article", "<script>never closed", "<!-- open", "</div></div>", "<p " + "'\"" * 20_000])
def test_broken_pages_without_text(page):
    assert main_text(page, TREE) in ("", "<")


def test_unclosed_article_and_cut_page():
    assert main_text(ARTICLE.split("<b>")[0], TREE) == "Café & bar\n\nOne"


TEXT = "The bridge was closed for repairs on Monday and will open again in the spring, the town said."
LAYOUTS = [
    "<body class='has-sidebar'>{}</body>", "<body class='search'>{}</body>", "<div class='page with-comments no-ads has-header'>{}</div>",
    "<form id='form1'>{}</form>", "<div class='login-page'>{}</div>"]
PARTS = ["<article class='post has-comments'>{}</article>", "<article id='cookies'>{}</article>", "<main class='search'>{}</main>"]


@pytest.mark.parametrize(("wrapper", "part"), [
    *((w, p) for w in [*LAYOUTS, "<div class='sidebar'>{}</div>", "<div id='search'>{}</div>"] for p in PARTS), *((w, "<div>{}</div>") for w in LAYOUTS)])
def test_names_of_wrappers_do_not_hide_the_page(wrapper, part):
    page = wrapper.format(f"<nav><a href='/'>Home</a></nav>{part.format(f'<h1>Bridge closed</h1><p>{TEXT}</p>')}<footer>The town</footer>")
    assert main_text(page, TREE) == f"Bridge closed\n\n{TEXT}"


@pytest.mark.parametrize("name", ["comments", "comment-list", "site-footer", "c-sidebar", "related-content", "ad-300x250", "promobox"])
def test_articles_beside_the_text_stay_out(name):
    beside = f"<div class='{name}'><article class='comment'><p>{TEXT} I doubt it.</p></article><article><p>{TEXT} So do I.</p></article></div>"
    assert main_text(f"<div><p>{TEXT}</p></div>{beside}", TREE) == TEXT
    assert main_text(f"<article><p>{TEXT}</p></article>{beside}", TREE) == TEXT


@pytest.mark.parametrize(("markup", "text"), [
    ("<svg class='i' title='a > b'/>", ""), ("<svg><text>no</text></svg>", ""), ("<math/>", ""),
    ("<math display='block'><semantics><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation encoding='tex'>\\frac12</annotation></semantics></math>", "1 2 ")])
def test_drawings_and_formulas(markup, text):
    page = f"<nav><a href='/'>Home</a></nav><article><p>{TEXT} Half is {markup} here.</p><p>{TEXT}</p></article><footer>The town</footer>"
    assert main_text(page, TREE) == f"{TEXT} Half is {text}here.\n\n{TEXT}"


def test_odd_rows(spark):
    rows = [(1, "u", None, "old"), (None, None, "", None), (3, "u", ARTICLE, None), (3, "u", ARTICLE, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [r["text"] for r in extract_main_text(pages).collect()]
    assert got[:2] == ["", ""] and got[2] == got[3] != ""
    assert extract_main_text(pages.where("false")).count() == 0


def test_ends_of_a_page_are_not_ends_of_its_text(spark, small_dir):
    """Whole pages, pages cut to their article and pages cut on either side of it have the same text."""
    pages = [r["html"] for r in spark.read.parquet(f"{small_dir}/pages.parquet").where("html like '%<article%</article>%'").collect()]
    assert pages
    for page in pages:
        start, end = page.index("<article"), page.rindex("</article>") + len("</article>")
        assert {main_text(p, TREE) for p in (page, page[start:end], page[start:], page[:end])} == {main_text(page, TREE)}
    assert main_text("<article><h1>Bridge closed</h1><p>A</p><p>B</p></article>", TREE) == "Bridge closed\n\nA\n\nB"


@pytest.mark.parametrize("attribute", ["title='It's nice'", 'title="5" wide"', "title=it's", "a=\"x > y\" b='>'", "title = 'a > b'"])
def test_stray_quotes_swallow_nothing(attribute):
    page = f"<article><p {attribute}>One's text</p><p title='b'>Two's</p><svg {attribute}/><p>End</p></article>"
    assert main_text(page, TREE) == "One's text\n\nTwo's\n\nEnd"
