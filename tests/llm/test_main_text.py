"""Main text of made-up pages, and the minimum cut against all labellings."""

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from dockcast.llm.main_text import extracted, main_text
from dockcast.llm.mincut import labelled

BODY = "It was a long day in the town, and many people went home late."

BLOG = f"""<html><head><title>News</title><style>p > b {{color: red}}</style></head><body class="has-sidebar">
<div class="site-header"><a href="/">Home</a> <h1>The Daily</h1></div>
<div class="cookie-notice">We use cookies to improve your experience. By going on you accept our policy.</div>
<div id="menu"><ul><li><a href=1>News<li><a href=2>Sport</a></ul></div>
<div class="post"><h1>A day in  town</h1><p>{BODY}<p>Short.
<div class="ad-slot">Buy our shoes today! They are the best shoes that you can get for money.</div>
<p title="a > b">Rain &amp; wind<br>came <b>qui</b>te fast &lt;see&gt;.</p><!-- <p>hidden</p> --></div>
<form><p>Please sign up for our letter, which we send every day.</p><input></form>
<div id="comments"><article class="comment"><p>I liked this, it was great and long enough to read.</p></article></div>
<script>document.write("<p>written</p>")</script><footer>&copy; The Daily. All rights reserved.</footer></body></html>"""

PLAIN = f"""<table><tr><td><a href=1>News</a><td><a href=2>Sport</a></table>
<div><h1>A day in town</h1><div>{BODY} {BODY}</div><div>Short.</div><div>{BODY} {BODY} {BODY}</div></div>
<p><a href=3>Imprint</a> | <a href=4>Contact</a>"""


def test_article_without_the_rest_of_the_page():
    assert main_text(BLOG).split("\n") == ["A day in town", BODY, "Short.", "Rain & wind came quite fast <see>."]


def test_page_without_telling_markup():
    assert main_text(PLAIN).split("\n") == ["A day in town", f"{BODY} {BODY}", "Short.", f"{BODY} {BODY} {BODY}"]


def test_pages_cut_off_anywhere_keep_what_was_read():
    page = f"<article><p>{BODY}</p><p>Salt &amp; pepper.</p></article>"
    assert main_text(page[:page.index("</p>") + 2]) == BODY
    assert main_text(page[:page.index("amp;") + 3]) == f"{BODY}\nSalt &"
    for end in range(0, len(BLOG), 7):
        main_text(BLOG[:end])


def test_long_pages_are_read_whole():
    page = "<article>" + "<p>One more.</p>" * 50_000 + "</article><footer>End.</footer>"
    assert main_text(page) == "\n".join(["One more."] * 50_000)
    assert main_text("<div>" * 20_000 + f"<p>{BODY}") == BODY


def test_odd_rows_and_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<p>", None), (None, f"<main>{BODY}", "x"), (None, f"<main>{BODY}", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = sorted(((r["page_id"], r["text"]) for r in extracted(pages).collect()), key=str)
    assert found == [(1, ""), (2, ""), (3, ""), (None, BODY), (None, BODY)]
    assert extracted(pages.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-4, 4), min_size=1, max_size=7),
       st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(1, 4)), max_size=10))
def test_cut_is_a_cheapest_labelling(evidence, edges):
    edges = [(a % len(evidence), b % len(evidence), w / 2) for a, b, w in edges]

    def cost(labels):
        wrong = sum(abs(e) for e, label in zip(evidence, labels) if e and (e > 0) != label)
        return wrong + sum(w for a, b, w in edges if labels[a] != labels[b])

    assert abs(cost(labelled(evidence, edges)) - min(map(cost, product([False, True], repeat=len(evidence))))) < 1e-6
