"""Wrappers and the text they find, on made-up pages."""

import pytest

from ledgerline.llm import extraction

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header><p>Site</p></header><nav><ul><li><a href="/">Home</a></li>{items}</ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; line</h1><p>First   <b>bold</b>&nbsp;text.<br><p>Second &lt;p&gt; 1 < 2</p>{more}<aside>See also</aside></article>
<section id="comments"><p>Nice!</p></section><form><p>Mail</p></form><footer>(c)</footer></body></html>"""


def test_text_of_pages(spark):
    rows = [(k, f"https://a.example/{k}", PAGE.format(items="<li>x</li>" * k, more="<p>More</p>" * (k % 2))) for k in range(6)]
    rows += [(10, None, None), (11, "", ""), (12, "http://b.example", "plain <i>words</i> only"), (1, None, "<p>twin id"), (13, "http://c.example", "<article><p>open")]
    schema = "page_id bigint, url string, html string"
    got = {(r.page_id, r.url): r for r in extraction.extract_text(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == len(rows)
    base = "Head & line\nFirst bold text.\nSecond <p> 1 < 2"
    for k in range(6):
        assert got[k, f"https://a.example/{k}"].text == base + "\nMore" * (k % 2)
    assert got[10, None].text == "" and got[10, None].n_chars == 0 and got[11, ""].text == ""
    assert got[12, "http://b.example"].text == "plain words only"
    assert got[1, None].text == "twin id" and got[13, "http://c.example"].text == "open"


def test_pages_of_one_host_use_different_containers(spark):
    pages = ["<nav>Menu</nav><article><p>One</p></article>", "<nav>Menu</nav><main><p>Two</p></main>", "<nav>Menu</nav><div><p>Three</p></div>"]
    rows = [(k, url, page) for url in ("https://a.example/", None) for k, page in enumerate(pages)]
    got = extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(got) == 6 and all(r.text == ("One", "Two", "Three")[r.page_id] for r in got)


def test_alignment_keeps_what_pages_share():
    wrapper = extraction.align(["<body", "#body", ">body"], ["<body", "<ul", ">ul", "#body", ">body"])
    assert wrapper == ["<body", "<ul?", ">ul?", "#body", ">body"]
    pages = [["<div", "#div=" + "a" * 16, ">div", f"#body={k:016}", *[f"#body={k + 50:016}"] * (k % 2)] for k in range(9)]
    assert extraction.align_all(pages) == ["<div", "#div=" + "a" * 16, ">div", "#body*+"]
    assert extraction.align(pages[0], pages[2]) == ["<div", "#div=" + "a" * 16, ">div", "#body*"]
    assert extraction.fold(["a", "b", "a", "b", "a", "b", "c"]) == ["a+", "b+", "c"]


@pytest.mark.parametrize(
    "page, text",
    [
        ('<body class="right-sidebar"><p>Long story</p></body>', "Long story"),
        ('<div class="content no-sidebar"><article><p>Long story</p></article></div>', "Long story"),
        ('<div class="right-sidebar"><article>Long story</article><div class="sidebar">Aside</div></div>', "Long story"),
        ('<form id="page"><header>Site</header><main>Long story</main></form>', "Long story"),
        ("<p>One</p><title-card>Two</title-card><svg/><p>Three</p>", "One\nTwo\nThree"),
        ("<p>One <button>press <p>Two", "One press\nTwo"),
        ("<svg><title>x</title><path/></svg><p>One</p><script>if (a<b) '</p>'", "One"),
        ('<article><div class="entry-header"><h1>Head</h1></div><section id="related-work">Work</section></article>', "Head\nWork"),
        ("<address>Alpha</address><summary>Beta</summary>", "Alpha\nBeta"),
        ('<article>Text</article><ol class="comment-list"><li><article>A much longer remark</article></ol>', "Text"),
        ('<article>Text<div class="related-posts">More</div><div id="newsletter">Mail</div></article>', "Text"),
        ("<p title='a>b'>One</p><!--> <p data-x=\"1\" 5\">Two</p><!-- <p>Three</p>", "One\nTwo"),
        ('<div class="cookie-law-info">We</div><div class="ad-300x250">Buy</div><div>Text</div>', "Text"),
    ],
)
def test_text_is_neither_lost_nor_glued(page, text):
    assert extraction.page_text(page) == text


def test_text_of_a_host_s_template_is_left_out(spark):
    # Made-up pages without telling names: a slogan and a menu in containers of their own, a heading beside the text.
    page = "<div>Fine goods since 1901</div><div><h2>Story</h2>{}</div><ul><li>Home<li>Shop</ul>"
    texts = ["".join(f"<p>Part {k} of {n}</p>" for k in range(n % 4 + 1)) for n in range(300)]
    rows = [(n, "https://a.example/", page.format(x)) for n, x in enumerate(texts)]
    rows += [(1000 + n, f"https://b{n}.example/", page.format(x)) for n, x in enumerate(texts[:5])]
    rows += [(2000 + n, "https://same.example/", page.format("<p>Same")) for n in range(9)]
    docs = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(150)
    got = {r.page_id: r.text for r in extraction.extract_text(docs).collect()}
    plain = {i: extraction.page_text(x) for i, _, x in rows}
    assert len(got) == len(rows) and plain[0] == "Fine goods since 1901\nStory\nPart 0 of 0\nHome\nShop"
    for n in range(300):
        assert got[n] == "\n".join(["Story", *(f"Part {k} of {n}" for k in range(n % 4 + 1))])
    assert all(got[i] == plain[i] for i in plain if i >= 1000)


def test_empty_table_long_page_and_clashing_columns(spark):
    schema = "page_id bigint, url string, html string, text int, host int, template string"
    assert extraction.extract_text(spark.createDataFrame([], schema)).count() == 0
    body = "".join(f"<div><p>Part {k}</p></div>" * (k % 3 + 1) for k in range(30_000))
    rows = [(n, "https://a.example/", f"<article>{body}<p>{n}</p></article>", 1, 2, "x") for n in range(3)]
    got = extraction.extract_text(spark.createDataFrame(rows, schema)).collect()
    assert {r.page_id: r.text.count("\n") for r in got} == dict.fromkeys(range(3), 60_000)
