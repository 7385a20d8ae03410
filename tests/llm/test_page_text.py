"""Main text of made-up pages."""

import time

from vellum.llm.html_text import extract_main_text, main_text

BODY = "A paragraph that is long enough to stand for the article's text, with several words in it."
PAGE = f"""<html><head><title>T</title><style>p {{}}</style><script>var a="<p>no</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
<div class="cookie-notice">We use cookies, and this notice is also a rather long line of text on the page.</div>
<main><article><header><h1>Title &amp; more</h1></header><p>{BODY}<br>Next
   line</p><p>Sh<b>or</b>t.<form><input><p>Your mail</p></form><div class="ad">Buy this now</div><p>{BODY}</article>
<section id="comments"><p>{BODY} says a reader.</p></section></main>
<aside>Related things to read</aside><footer>&copy; someone</footer></body></html>"""


def test_article_without_page_furniture():
    assert main_text(PAGE) == f"Title & more {BODY} Next line Short. {BODY}"


def test_all_sections_of_a_page_without_article():
    long, short = BODY * 13, BODY * 4
    menu = "<ul><li><a>One</a><li><a>Two</a><li><a>Six</a></ul>"
    page = f"<body>{menu}<div id=content><h1>Title</h1><section><p>{long}</section><section><p>{short}</section></div></body>"
    assert main_text(page) == f"Title {long} {short}"
    articles = f"<div>{menu}<article><p>{long}</article><p>x<article><p>{short}</article></div>"
    assert main_text(articles) == f"{long} {short}"


def test_class_names_do_not_discard_the_article():
    side = f'<div class="sidebar"><p>{BODY}</div>'
    for tag in ("main", "article", "div"):
        page = f'<div class="content-sidebar-wrap"><{tag}><p>{BODY}<p>{BODY}<p>{BODY}</{tag}>{side}</div>'
        assert main_text(page) == f"{BODY} {BODY} {BODY}"
    comments = f'<section id="comments"><article class="comment"><p>{BODY * 9}</article></section>'
    assert main_text(f"<main><article><p>{BODY}</article>{comments}</main>") == BODY


def test_optional_tags_and_a_form_around_the_page():
    menu = "<nav><a>One</a><a>Two</a></nav>"
    article = f"<h1>Title</h1><p>{BODY}<p>{BODY}"
    for start in ("<head><title>T</title><body>", "<html><head><meta charset=utf-8><title>T</title>", "<title>T</title>"):
        assert main_text(f"{start}{menu}<div>{article}</div>") == f"Title {BODY} {BODY}"
        assert main_text(f"{start}{menu}<article>{article}</article>") == f"Title {BODY} {BODY}"
    assert main_text(f"<head><title>T</title>{BODY}") == BODY
    for tag in ("article", "div"):
        page = f"<body><form action=x><input type=hidden>{menu}<{tag}>{article}</{tag}><select><option>One</select></form>"
        assert main_text(page) == f"Title {BODY} {BODY}"
    assert main_text(f"<body><article>{article}</article><form><p>Write to us<p>Your name</form>") == f"Title {BODY} {BODY}"


def test_names_that_only_contain_a_furniture_word():
    parts = f'<h2 class="section-banner">Part</h2><div class="social-science"><p>{BODY}</div><p>A <em class="related">close</em> word'
    page = f'<article><p>{BODY}{parts}<div class="site-ad box"><p>Buy</div><div id="related-posts"><p>More</div></article>'
    assert main_text(page) == f"{BODY} Part {BODY} A close word"


def test_time_grows_with_the_page():
    spent = []
    for count in (4_000, 32_000):
        start = time.process_time()
        assert main_text(f"<div><p>{BODY}" * count).count(BODY) == count
        assert main_text("<div><b>x" * count + "</i></p></b>" * count).count("x") == count
        spent.append(time.process_time() - start)
    assert spent[1] < 24 * spent[0]  # eight times the size; the square would be 64


def test_odd_pages(spark):
    pages = [None, "", "<p>", "just text", "<nav>menu</nav>", "<b>a</i>b</b><p>c", "<div>" * 3000 + "deep", "a &lt;b&gt; &#233;"]
    expected = ["", "", "", "just text", "", "ab c", "deep", "a <b> é"]
    rows = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(pages)], "page_id long, url string, html string, text string")
    got = sorted(extract_main_text(rows).collect())
    assert [(r.text, r.n_chars) for r in got] == [(t, len(t)) for t in expected]
    assert extract_main_text(rows.limit(0)).count() == 0
