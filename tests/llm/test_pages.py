"""Main text of web pages. All pages are made up."""

from __future__ import annotations

from tryline.llm.pages import extract_text, text_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>hidden</p> --><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p><b>One  two<br>three<p>Four &lt;5&gt; &eacute;&#8212;<i>x</i>y</p><div id=comments><p>Nice!</p></div>
<ul><li>first<li>second</ul><form><p>Name</p></form><aside>More</aside></article><footer>&copy; Site</footer>"""


def test_blocks():
    assert [body for body, _ in text_blocks(PAGE)] == ["A & B", "One two three", "Four <5> é—xy", "first", "second"]
    assert [body for body, _ in text_blocks("a < b <p>c > d<p title='>'>e")] == ["a < b", "c > d", "e"]
    assert text_blocks("") == text_blocks("<p") == []


def test_templates_of_a_host_are_deleted(spark):
    bar = "<div><p>Follow us on all networks</p></div>"
    rows = [(k, f"http://x.example/{k}", f"<p>Text number {k}</p>{bar}") for k in range(8)]
    rows += [(20, "http://y.example/1", f"<p>Other</p>{bar}"), (21, None, None), (22, "http://x.example/9", ""), (3, *rows[3][1:])]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = sorted((r.page_id, r.text) for r in extract_text(pages).collect())
    assert got == sorted([*((k, f"Text number {k}") for k in range(8)), (3, "Text number 3"), (20, "Other\nFollow us on all networks"), (21, ""), (22, "")])
    assert extract_text(pages.limit(0)).count() == 0


def test_templates_do_not_depend_on_the_size_of_the_host(spark):
    bar = "<div><p>Open on Sundays</p></div>"
    rows = [(k, f"http://x.example/{k}", f"<p>Text number {k}</p>{bar if k < 6 else ''}") for k in range(200)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {k: f"Text number {k}" for k in range(200)}


def test_copies_of_an_article_keep_their_text(spark):
    bar = "<div><p>Follow us on all networks</p></div>"
    body = "<div id=content><p>The harbour was quiet that morning.</p><p>Two boats had left before dawn, and nobody knew where they went.</p></div>"
    text = "The harbour was quiet that morning.\nTwo boats had left before dawn, and nobody knew where they went."
    rows = [(k, f"http://x.example/{k}", f"<html><head><title>Title {k}</title></head><body>{bar}{body}</body></html>") for k in range(6)]
    rows += [(10 + k, f"http://y.example/{k}", f"<article><h1>Title {k}</h1>{body}</article>") for k in range(6)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got == {k: text for k in range(6)} | {10 + k: f"Title {k}\n{text}" for k in range(6)}


def test_main_text_stays():
    story = "<p>The harbour was quiet that morning.</p>"
    text = "The harbour was quiet that morning."
    for page in (f'<div class="content has-sidebar">{story}</div>', f'<section class="social-history">{story}</section>', f'<div class="-">{story}</div>'):
        assert [body for body, _ in text_blocks(page)] == [text]
    assert text_blocks(f'<div class="x cookie-notice">{story}</div>') == []
    beside = f"<article><p>Read more</p></article><div>{story}</div>"
    assert text in [body for body, _ in text_blocks(beside)]
    assert [body for body, _ in text_blocks(f"<article>{story}</article><div>Open today</div>")] == [text]
