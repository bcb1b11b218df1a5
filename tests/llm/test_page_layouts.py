"""Hand-written pages of different layouts. All of their text is made up for the tests."""

import os
import time

import pytest

from accesslens.llm import html_text

TITLE = "How the old mill came back to life"
FIRST = "The mill by the river had stood empty for thirty years when two neighbours decided to repair its wheel. They began with the roof, which had lost most of its tiles in the winter storms."
SECOND = "By the following spring the wheel turned again, slowly at first, and the first sacks of flour were carried up the hill to the bakery. Visitors now come every weekend to watch it at work."
ARTICLE = f"{TITLE}\n\n{FIRST}\n\n{SECOND}"
MENU = "<li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a><li><a href='/contact'>Contact</a>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"

PAGES = {
    "main with generated names": f"<nav class=css-1x><ul>{MENU}</ul></nav><main class=css-9k><h1 class=css-h>{TITLE}</h1><p class=css-p>{FIRST}</p><p class=css-p>{SECOND}</p></main><footer class=css-2>© 2024 Mill</footer>",
    "table layout": f"<table><tr><td><ul>{MENU}</ul></td></tr><tr><td><h1>{TITLE}</h1>{BODY}</td></tr><tr><td><footer>Copyright 2024 Mill</footer></td></tr></table>",
    "divisions only": f"<div class=menu><ul>{MENU}</ul></div><div class=content><h1>{TITLE}</h1><div>{FIRST}</div><div>{SECOND}</div></div><div class=footer>All rights reserved</div>",
    "article in sections": f"<header><a href=/>The Mill Post</a></header><article><section><h2>{TITLE}</h2><p>{FIRST}</section><section><p>{SECOND}</section></article><aside class=related><a href=1>More mills</a></aside>",
    "no structure": f"<h1>{TITLE}</h1>{BODY}",
    "old capitals": f"<BODY><UL CLASS=nav>{MENU.upper()}</UL><H1>{TITLE}</H1><P>{FIRST}<P>{SECOND}<FORM>Search <INPUT></FORM></BODY>",
    "deep wrappers": "<div>" * 40 + f"<h1>{TITLE}</h1>{BODY}" + "</div>" * 40 + f"<nav>{MENU}</nav>",
    "with reader comments": f"<article class=post><h1>{TITLE}</h1>{BODY}</article><section class=comments><div>Great story, thank you so much for writing about our village and its people.</div><div>I remember the mill from my childhood.</div></section>",
    "cookie notice": f"<div class=cookie-banner>We use cookies to improve your visit. By going on you accept them.</div><main id=content><h1>{TITLE}</h1>{BODY}</main>",
    "custom elements": f"<site-nav><nav>{MENU}</nav></site-nav><story-body class=sc-a1><h1>{TITLE}</h1>{BODY}</story-body><footer><small>© Mill</small></footer>",
    "stray quotes": f"<nav>{MENU}</nav><article class=\"x\"\"><h1 '>{TITLE}</h1><p \">{FIRST}</p><p title='a'b'>{SECOND}</p></article>",
}


@pytest.fixture(scope="module")
def model(spark, data_root):
    return html_text.fit_pages(spark.read.parquet(os.path.join(data_root, "sf0.1", "pages.parquet")))


@pytest.mark.parametrize("layout", PAGES)
def test_article_is_found_in_any_layout(model, layout):
    assert html_text.main_texts(model, [f"<html><body>{PAGES[layout]}</body></html>"]) == [ARTICLE]


@pytest.mark.parametrize("markup", ["<a", "<a<", '<a x="', "<p '", "<svg x='", "<!", "</"])
def test_broken_markup_takes_little_time(markup):
    start = time.process_time()
    html_text.blocks(markup * 100_000)
    assert time.process_time() - start < 1


def test_stray_quotes_hide_and_leak_nothing():
    text = lambda html: [b.text for b in html_text.blocks(html)]
    assert text("<p><a href=\"x\"\">one</a><p '>it's text</p><p title='a>b' \">c") == ["one", "it's text", "c"]
