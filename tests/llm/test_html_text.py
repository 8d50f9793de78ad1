import pytest

from quarry.llm.html_text import extract_text, main_text, page_texts

LONG = "A sentence of the article that goes on for quite a while, with commas and all. " * 3
LINKS = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(12))

# Pages made up for the test, each with what its article says.
PAGES = {
    "no article element": (
        f'<body><div id="top"><ul>{LINKS}</ul></div><div class="page"><div class="text"><h1>Title &amp; more</h1>'
        f'<p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div class="sidebar"><p>{LONG}</p></div></div>'
        f'<div class="footer">Imprint</div></body>', ["Title & more", LONG, "Short.", LONG]),
    "title outside the text": (
        f'<header><h1>Site</h1></header><div id="a"><div>{"".join(f"<a href=x>Go {i}</a> " for i in range(9))}</div></div>'
        f'<div class="post"><h1>Title</h1><div class="entry"><p>{LONG}</p><p>b</p></div></div><aside>{LONG}</aside>',
        ["Title", LONG, "b"]),
    "parts inside the article": (
        f'<main><article><header><h1>T</h1></header><p>a&nbsp;b<br>c  <b>d</b>e</p><div class="ad">Buy {LONG}</div>'
        f'<form><p>Name</p><input></form><ul><li>one<li>two</ul><section id="comments"><p>{LONG}</p></section>'
        f'<script>var x = "</p><p>no";</script><p>end</article></main>', ["T", "a b c de", "one", "two", "end"]),
    "notice and comment articles": (
        f'<div role="alert">Cookies {LONG}</div><article>Plain text<p>x &lt;y&gt; &#233;</p></article>'
        f'<article class="comment"><p>{LONG}{LONG}</p></article><!-- {LONG} -->', ["Plain text", "x <y> é"]),
    "never closed": (f"<html><nav><ul>{LINKS}</ul></nav><article><h1>T<p><b>{LONG}<p>b", ["T", LONG, "b"]),
    "two sections": (
        f'<div id="top"><ul>{LINKS}</ul></div><div class="page"><section><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></section>'
        f'<section><p>{LONG}</p></section></div>', [LONG] * 4),
    "long quotation": (
        f'<div><ul>{LINKS}</ul></div><div><p>{LONG}</p><blockquote><p>{LONG * 4}</p></blockquote><p>End of it.</p></div>',
        [LONG, LONG * 4, "End of it."]),
    "marks on the article": (
        f'<nav>{LINKS}</nav><div class="layout no-sidebar"><article class="post category-social"><h1>T</h1><p>{LONG}</p>'
        f'<h2 id="related-work">Related work</h2><p>{LONG}</p><section id="search"><h2>Search</h2><p>{LONG}</p></section>'
        f'<div class="social-links">{LINKS}</div></article></div>',
        ["T", LONG, "Related work", LONG, "Search", LONG]),
    "certain mark on the whole text": (f'<div class="widget"><p>{LONG}</p><p>{LONG}</p></div><ul>{LINKS}</ul>', [LONG, LONG]),
    "head without an end": (f"<html><head><title>T</title><meta charset=x><body><p>{LONG}</p>", [LONG]),
    "head and body without tags": (f"<head><title>T</title><p>{LONG}</p>", [LONG]),
    "page inside a form": (
        f'<body><form action="x"><ul>{LINKS}</ul><div id="main"><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p><p>b</p></div>'
        f'<label>Name</label><input><select><option>One</select></form>', [LONG, LONG, LONG, "b"]),
    "article inside a form": (
        f'<form><ul>{LINKS}</ul><article><h1>T</h1><p>{LONG}</p></article><div class="comments"><p>{LONG * 3}</p></div></form>',
        ["T", LONG]),
    "form beside an article": (f'<article><p>{LONG}</p></article><form><p>{LONG * 3}</p></form>', [LONG]),
    "comments as listed articles": (
        f'<article><h1>T</h1><p>{LONG}</p></article><ol class="thread"><li><article><p>{LONG * 4}</p></article></ol>', ["T", LONG]),
    "listed comments beside plain text": (
        f'<main><h1>T</h1><p>{LONG}</p><ol><li><article><p>{LONG * 4}</p></article></ol></main>', ["T", LONG]),
    "comments as articles in a section": (
        f'<article><div><h1>T</h1></div><p>{LONG}</p></article><section><article><p>{LONG * 4}</p></article></section>',
        ["T", LONG]),
    "title in a header of main": (
        f'<header><h1>Site</h1></header><main><header><h1>T</h1></header><p>{LONG}</p></main>', ["T", LONG]),
    "only listed articles": (f'<ul><li><article><p>{LONG}</p></article></ul>', [LONG]),
    "no text": ("<html><head><title>T</title></head><body><img></body>", []),
    "plain": ("just text", ["just text"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_of_made_up_pages(name):
    html, blocks = PAGES[name]
    assert main_text(html) == "\n".join(" ".join(b.split()) for b in blocks)


def test_odd_pages(spark, odd):
    df = spark.createDataFrame([(None, "a"), ("", "b"), ("<p>" + "word " * 300_000, "c"), ("<div>" * 5000 + "x", "d")],
                               "html STRING, text STRING")
    texts = {r.html and len(r.html): r.found for r in extract_text(df, "found").collect()}
    assert texts[None] == texts[""] == "" and len(texts[1_500_003]) == 1_499_999 and texts[25_001] == "x"
    assert extract_text(df.limit(0)).count() == 0
    out = page_texts(spark, odd).collect()
    assert len(out) == spark.read.parquet(f"{odd}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in out)
