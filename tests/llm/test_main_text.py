"""Main text of made-up pages whose articles are known."""

import random
import time

import pytest

from roundlens.llm import main_text

ARTICLE = ["A title", "First words, and more, of the text & its rest.", "A short one.", "Last: see here, for more."]

INNER = ("<h1>A title</h1>{a}<p>First <b>words</b>, and\n more, of the text &amp; its rest.<br>{b}"
         "<p>A&#32;short&nbsp;one.</p><p>Last: see <a href='/x'>here</a>, for more.</p>")
NOISE = ["<nav><ul><li><a href='/'>Home</a><li><a href='/b'>News</a></ul></nav>", "<script>var a = '</p>,,,,';</script>",
         "<div class='ad'>Buy, buy, buy, buy now, cheap, very cheap, today!</div>", "<style>p{margin:0}</style>",
         "<form><label>Mail</label><input name=m><button>Send</button></form>", "<!-- a, note -->",
         "<aside><p>Other stories, many, of them, here</p></aside>", "<div id='cookie-banner'><p>We use cookies, sorry.</p></div>",
         "<section class='comments'><p>Nice, really, nice, post, thanks!</p></section>", "<footer>&copy; us, 2020</footer>",
         "<ul><li><a href='/1'>One</a><li><a href='/2'>Two</a><li><a href='/3'>Three</a></ul>"]


@pytest.mark.parametrize("box", ["<article>{}</article>", "<div class='content'>{}</div>", "<main><div>{}</div></main>",
                                 "<article><section>{}</section></article>", "{}"])
def test_article_without_its_surroundings(box):
    draw = random.Random(7)
    for _ in range(30):
        pick = lambda n: "".join(draw.sample(NOISE, n))
        inner = INNER.format(a=draw.choice(["", NOISE[2]]), b=draw.choice(["", NOISE[5], NOISE[1]]))
        page = f"<!DOCTYPE html><html><head><title>A title</title></head><body>{pick(3)}{box.format(inner)}{pick(4)}</body></html>"
        assert main_text.main_text(page).split("\n") == ARTICLE


@pytest.mark.parametrize("box", [
    "<div class='layout has-sidebar'><article>{}</article></div>", "<div id='no-comments'>{}</div>", "<form id=all>{}</form>",
    "<div class='widget'><article>{}</article></div>", "<form><div class='sidebar'><div>{}</div></div></form>",
    "<div class='modal'><main>{}</main></div>"])
def test_marked_wrapper_of_the_article(box):
    inner = INNER.format(a=NOISE[2], b=NOISE[7])
    page = f"<body>{NOISE[0]}{box.format(inner + NOISE[8])}{NOISE[4]}{NOISE[9]}</body>"
    assert main_text.main_text(page).split("\n") == ARTICLE


@pytest.mark.parametrize("box", [
    "<article>{}</article>", "<main>{}</main>", "<div>{}</div>", "{}", "<main><article>{}</article><ul><li><a href=/>More</a></ul></main>"])
def test_sections_of_unequal_length(box):
    long = "<section><h2>Long</h2><div>" + "<p>Many words, of the first part.</p>" * 10 + "</div></section>"
    short = "<section><h2>Short</h2><div><p>Few words.</p></div></section>"
    points = "<ul><li>one point<li>another <a href='/p'>point</a><li>the last</ul>"
    page = f"<body>{NOISE[0]}{box.format(long + short + points)}{NOISE[10]}{NOISE[2]}{NOISE[9]}</body>"
    assert main_text.main_text(page).replace("\nMore", "").split("\n") == [
        "Long", *["Many words, of the first part."] * 10, "Short", "Few words.", "one point", "another point", "the last"]


@pytest.mark.parametrize("box", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_lists_of_links_in_an_article(box):
    sources = "<h2>Sources</h2><ul><li><a href=/1>One book</a><li><a href=/2>Two books</a><li><a href=/3>A site</a></ul>"
    text = main_text.main_text(f"<body>{NOISE[10]}{box.format(INNER.format(a='', b='') + sources)}{NOISE[0]}{NOISE[10]}</body>")
    assert text.split("\n") == [*ARTICLE, "Sources", "One book", "Two books", "A site"]


@pytest.mark.parametrize("box", ["<article>{}</article>", "<main>{}</main>"])
def test_sections_named_like_furniture(box):
    manual = "<section id='search'><h2 id=menu>Search</h2><p>How to look, and where.</p></section>"
    dropped = "<div id='comments'><p>Nice, really!</p></div><div id=ad><p>Buy, buy!</p></div><form id=search>Find</form>"
    page = f"<body>{NOISE[0]}{box.format(INNER.format(a='', b='') + manual + dropped)}<div id=search><p>Find, here</div></body>"
    assert main_text.main_text(page).split("\n") == [*ARTICLE, "Search", "How to look, and where."]


@pytest.mark.parametrize("tag", ["article", "main"])
def test_header_of_an_article_stays(tag):
    page = f"<header><p>Our site, ours</header><{tag}><header><h1>A title</h1></header><p>Some text, here.</p></{tag}>"
    assert main_text.main_text(page) == "A title\nSome text, here."


def test_comments_longer_than_the_article():
    comments = "<div class='comment-list'>" + "<p>Nice, really, nice, post, thanks!</p>" * 30 + "</div>"
    assert main_text.main_text(f"<div>{INNER.format(a='', b='')}</div>{comments}").split("\n") == ARTICLE


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &lt;text&gt;", "plain <text>"), ("<p>a", "a"), ("<p>x<script>y", "x"), ("<nav>menu</nav>", ""),
    ("<ul><li>one<li>two</ul>", "one\ntwo"), ("<p>a</b></i></div>b", "ab"), ("<<<", "<<<")])
def test_odd_pages(html, text):
    assert main_text.main_text(html) == text


def test_long_and_deep_pages():
    start = time.process_time()
    assert main_text.main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text.main_text("<div>a</i></p></b>" * 50_000).count("a") == 50_000
    assert main_text.main_text("<div><b>a" * 20_000 + "</b></div>" * 20_000).count("a") == 20_000
    assert time.process_time() - start < 20
    assert len(main_text.main_text("<article>" + "<p>word, " * 30_000)) == 30_000 * 6 - 1


def test_table(spark):
    pages = spark.createDataFrame([(1, "<p>a b", "x"), (2, None, None), (1, "<p>a b", "x")], "id int, html string, text string")
    rows = main_text.add_main_text(pages).collect()
    assert [(r.page.id, r.page.text, r.text) for r in rows] == [(1, "x", "a b"), (2, None, ""), (1, "x", "a b")]
    assert main_text.add_main_text(pages.limit(0)).count() == 0
