"""Main text of made-up pages, and the minimum cut against all possible cuts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from registry_engine.llm import main_text
from registry_engine.llm.page_blocks import page_blocks

START = np.array(main_text.START)
ONE = "The river rose by a metre overnight, and the lower bridge was closed to traffic until noon."
TWO = "Engineers who inspected the pillars in the afternoon found no damage that needed repair."
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>Contact</a></ul>"

# Pages made up for the test; each gives the headline and both sentences, or the sentences alone.
PAGES = {
    "named parts": (f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Daily Paper</header><nav>{MENU}</nav>
        <main><article><h1>High water</h1><p>{ONE}<p>{TWO}</article></main><aside><p>{ONE}</p></aside>
        <footer>&copy; Paper</footer></body></html>""", True),
    "classes": (f"""<div class="top-menu">{MENU}</div><div id="cookie-notice"><p>We use cookies to improve this site.
        Please accept them all to go on.</p><button>OK</button></div><div class="entry-content"><h2>High water</h2><div>{ONE}</div>
        <div class="ad">Buy boots now!</div><div>{TWO}</div></div><div class="sidebar"><p>{TWO}</p></div>""", True),
    "reader comments": (f"""<article><header><h1>High water</h1></header><p>{ONE}</p><p>{TWO}</p>
        <section id="comments"><article class="comment"><p>{ONE} I saw it too.</p></article></section></article>""", True),
    "sidebar in the name of the whole": (f"""<div class="page with-sidebar"><article><h1>High water</h1><p>{ONE}</p><p>{TWO}</p></article></div>""", True),
    "nothing named": (f"""<table><tr><td>{MENU}<td><p>{ONE}<p>{TWO}</table><p><a href=/x>Next page</a> <a href=/y>Top</a>""", False),
    "form around the page": (f"""<form action=/s><input name=q><select><option>All</select><div role="main"><h1>High <b>wa</b>ter</h1>
        <p>{ONE}</p><p>{TWO}</p></div></form><script>var a = "</p><p>no</p>";</script>""", True),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages_give_their_article(name):
    html, headline = PAGES[name]
    assert main_text.main_text(html, START) == "\n".join(["High water"] * headline + [ONE, TWO])


def test_odd_markup():
    cases = {None: [], "": [], " \n ": [], "a &lt; b &amp;&nbsp; c<br>d": ["a < b & c d"], "x<![CDATA[ y ]]>z": ["xz"],
             "<p>one<!-- two <p> three": ["one"], "</p></div>one<p>two</b>": ["one", "two"], "&#xD800;&bogus; &eacute": ["\ufffd&bogus; é"],
             "<pre>a\n  b</pre>c": ["a b", "c"], "<title>t</title><svg><text>s</text></svg>1 < 2": ["1 < 2"]}
    for html, want in cases.items():
        assert [b.text for b in page_blocks(html)] == want
    deep = "<div>" * 20_000 + "word " * 100_000 + "</div>" * 20_000
    assert len(page_blocks(deep)) == 1


def test_cut_is_the_cheapest_of_all():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randint(1, 8)
        gain = [rng.choice((-3, -1.5, -1, 0, 1, 2, 2.5)) for _ in range(n)]
        ties = [(a, b, rng.choice((0.5, 1, 3))) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side):
            return (sum(g for g, kept in zip(gain, side) if g > 0 and not kept)
                    - sum(g for g, kept in zip(gain, side) if g < 0 and kept)
                    + sum(c for a, b, c in ties if side[a] != side[b]))
        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert cost(main_text.source_side(gain, ties)) == pytest.approx(best)


def test_whole_tables(spark):
    rows = [(i, "u", PAGES["named parts"][0], "clash") for i in range(60)]
    rows += [(60, None, None, None), (61, "u", "", "x"), (61, "u", "", "x"), (62, "u", "<nav>" + MENU * 2000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = main_text.extract_main_text(pages).orderBy("page_id").collect()
    assert [r.page_id for r in found] == [r[0] for r in rows]
    assert {r.text for r in found[:60]} == {f"High water\n{ONE}\n{TWO}"} and {r.text for r in found[60:]} == {""}
    assert all(r.n_chars == len(r.text) for r in found)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
