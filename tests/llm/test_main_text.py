"""Main text of pages: made-up layouts, held-out examples and minimum cuts by brute force."""

from __future__ import annotations

import itertools
import random

import pytest

from starboard.llm.main_text import extract_main_text, main_text, minimum_cut, page_texts, train_classifier
from starboard.llm.page_blocks import page_blocks
from starboard.llm.page_examples import example_pages

LONG = "The quick brown fox jumps over the lazy dog, and then it does so again. "
PAGES = {
    "elements": (
        f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>x</p>";</script><body><header>Site</header>
        <nav><a href=/>Home</a></nav><article><header><h1>A  title</h1></header><p>{LONG * 3}<br>Next&nbsp;line &amp; more
        <p>Short.<p><b>Bold</b>ly <a href=/x>linked</a> text.</article><aside><p>{LONG}</p></aside>
        <footer>&copy; us</footer>""",
        ["A title", f"{LONG * 3}Next line & more", "Short.", "Boldly linked text."]),
    "classes": (
        f"""<body class="has-sidebar ad-free"><div id="cookie-notice"><p>{LONG}</p></div><div class="main-menu"><ul><li>
        <a href=/>Home</a></ul></div><div class="articleBody"><h1>Title</h1><p>{LONG}</p><div class="ad-slot">{LONG}
        </div><p>Yes.</p><ul><li>One thing to say.</li></ul></div><section id="comments"><article><p>{LONG * 2}</p>
        </article></section><form><label>Name</label><input><button>Send</button></form></body>""",
        ["Title", LONG, "Yes.", "One thing to say."]),
    "plain": (
        f"""<table><tr><td><a href=/>One</a><td><a href=/>Two</a></tr></table><div><div><h2>Title</h2><p>{LONG * 4}</p>
        <p>So it is.</p><p>{LONG * 5}</p></div></div><div><a href=/>Back</a></div>""",
        ["Title", LONG * 4, "So it is.", LONG * 5]),
}


@pytest.fixture(scope="module")
def weights():
    return train_classifier()


@pytest.mark.parametrize("name", PAGES)
def test_whole_article_and_nothing_else(weights, name):
    html, expected = PAGES[name]
    assert main_text(html, weights).split("\n") == [" ".join(t.split()) for t in expected]


def test_unseen_layouts_of_known_articles(weights):
    """Pages that the classifier was not trained on."""
    found = wanted = right = 0
    for html, texts in example_pages(300, seed=1):
        got = set(main_text(html, weights).split("\n")) - {""}
        found, wanted, right = found + len(got), wanted + len(texts), right + len(got & texts)
    assert right >= 0.97 * wanted and right >= 0.95 * found


def test_minimum_cut_equals_the_cheapest_of_all_labellings():
    rnd = random.Random(4)
    for _ in range(150):
        n = rnd.randrange(1, 9)
        votes, links = [rnd.randrange(-9, 10) + 0.5 for _ in range(n)], [{} for _ in range(n)]
        for i, j in itertools.combinations(range(n), 2):
            if rnd.random() < 0.5:
                links[i][j] = links[j][i] = rnd.randrange(1, 6)

        def cost(labels) -> float:
            return (sum(abs(v) for v, label in zip(votes, labels) if label != (v > 0))
                    + sum(c for i in range(n) for j, c in links[i].items() if i < j and labels[i] != labels[j]))
        assert cost(minimum_cut(votes, links)) == min(map(cost, itertools.product([False, True], repeat=n)))


@pytest.mark.parametrize("html", ["", "no markup", "<p>cut <b", "<p>cut<!-- off", "<p>a</div></p></b>", "<script>x"])
def test_broken_pages_are_read(html):
    assert [b.text for b in page_blocks(html)] == {
        "no markup": ["no markup"], "<p>cut <b": ["cut"], "<p>cut<!-- off": ["cut"],
        "<p>a</div></p></b>": ["a"]}.get(html, [])


def test_odd_tables(spark):
    html = PAGES["elements"][0]
    long = "<article>" + "".join(f"<p>{LONG}{i}</p>" for i in range(20_000)) + "</article>"
    pages = spark.createDataFrame([(1, html, 7), (1, html, 7), (None, None, 1), (2, long, 1), (3, "", None)],
                                  "page_id long, html string, n_chars int").selectExpr("*", "'u' AS text")
    got = extract_main_text(pages)
    assert got.dtypes == [("page_id", "bigint"), ("text", "string"), ("n_chars", "bigint")]
    rows = got.collect()
    assert sorted((r.page_id or 0, r.text.count("\n")) for r in rows) == [(0, 0), (1, 3), (1, 3), (2, 19_999), (3, 0)]
    assert all(len(r.text) == r.n_chars for r in rows)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_query_reads_every_page(spark, sf0001):
    got = page_texts(spark, sf0001)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert got.count() == got.where("n_chars > 0").count() == spark.read.parquet(f"{sf0001}/pages.parquet").count()
