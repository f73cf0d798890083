"""What belongs to the main text of a page. The pages are made up for the test."""

from __future__ import annotations

import time

import pytest

from tractml.llm.html_text import main_text

PROSE = "A sentence of plain prose that goes on for a while, as articles do. "
MENU = "<nav><a href=x>Home</a><a href=y>News</a></nav><ul class=menu><li><a>One</a></li><li><a>Two</a></li></ul>"
END = "<footer><p>Imprint and contact</p></footer>"


def page(body):
    return f"<html><head><title>no</title></head><body>{MENU}{body}{END}</body></html>"


@pytest.mark.parametrize("body", [
    f"<div><h1>Title</h1><section><p>{PROSE * 9}</p></section><section><p>{PROSE * 4}</p></section></div>",
    f"<div id=content><div><p>{PROSE * 9}</p></div><div><p>{PROSE * 5}</p></div></div>",
    f"<article><p>{PROSE * 9}</p></article><article><p>{PROSE * 6}</p></article>",
    f"<article><div class=entry-header><h1>Title</h1></div><p>{PROSE * 5}</p><section id=social-impact><p>{PROSE}</p></section>"
    f"<h2 id=related-work>More</h2><p>{PROSE * 2}</p></article>",
    f"<form action=x><input name=q><div><article><p>{PROSE * 8}</p></article></div></form>",
])
def test_all_of_the_article_stays(body):
    import re
    expected = " ".join(re.sub("<[^>]+>", " ", body).split())
    assert main_text(page(body)) == expected


def test_parts_of_the_page_go():
    extra = (f"<div class=related-posts><a>Other</a></div><form><p>Subscribe to our letter</p><input></form>"
             f"<section id=comments><p>{PROSE}</p></section><div class=share-buttons><a>Share</a></div>")
    assert main_text(page(f"<article><p>{PROSE * 9}</p>{extra}</article>")) == (PROSE * 9).strip()


@pytest.mark.parametrize("tag", ["div", "blockquote", "b"])
def test_deep_nesting_takes_linear_time(tag):
    def seconds(n):
        html = "".join(f"<{tag}>word {i} " for i in range(n)) + f"</{tag}>" * n
        start = time.process_time()
        assert main_text(html).startswith("word 0")
        return time.process_time() - start

    seconds(2_000)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)
