"""Ranked search against scores of all pairs in plain Python; the texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starboard.llm import search
from starboard.llm.tables import read_corpus

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs: list, items: list, k: int = 20) -> list[tuple]:
    held = [(doc_id, c, sum(c.values())) for doc_id, text in docs if (c := Counter(terms(text)))]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item_id, text in items:
        scored, wanted = [], Counter(terms(text))
        for doc_id, c, n in held:
            m = 100 - 25 + 25 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * times
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t, times in wanted.items() if t in c)
            if score:
                scored.append((-score, doc_id is None, doc_id, score))
        scored.sort()
        out += [(item_id, i + 1, s[2], s[3]) for i, s in enumerate(scored[:k])]
    return out


def order(rows) -> list:
    return sorted((tuple(r) for r in rows), key=str)


@pytest.fixture(scope="module")
def tables(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "日本", "A-b", "x_y", "7"]
    docs = [(i * 7 % 1009, " ".join(rnd.choices(words, k=rnd.randrange(1, 60)))) for i in range(900)]
    docs += [(2000 + i, "W1 w2 w3") for i in range(40)] + [(5000, None), (5001, ""), (5002, "..."), (None, "w1 w2")]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randrange(1, 30)))) for i in range(60)]
    items += [(60, "w1 w2 w3 w3"), (61, None), (62, "none of these"), (None, "w9"), (60, "w1 w2 w3 w3")]
    return docs, items


def frames(spark, docs, items):
    return (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score").repartition(5),
            spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS rank"))


@pytest.mark.parametrize("items_at_once", [5000, 9])
def test_equals_scores_of_all_pairs(spark, tables, items_at_once, monkeypatch):
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", items_at_once)
    got = search.rank_documents(*frames(spark, *tables))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert order(got.collect()) == order(expected(*tables))


def test_long_items_and_texts(spark, tables):
    docs = tables[0][:50] + [(9000, "w1 w2 " * 200_000)]
    items = [(0, "w1 w3 " * 2_000_000), (1, "w2")]  # scores beyond what floats hold exactly
    assert order(search.rank_documents(*frames(spark, docs, items)).collect()) == order(expected(docs, items))


def test_empty_tables(spark, tables):
    docs, items = frames(spark, *tables)
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
    assert search.rank_documents(docs, items.where("item_id = 61")).count() == 0


def test_weak_pairs_are_left_out(tables):
    """Most pairs of nodes are never scored once each item has its best documents."""
    rnd, topics = np.random.default_rng(1), 16
    groups = np.repeat(np.eye(topics), 25, axis=1)  # terms of one topic stand together
    wanted = rnd.random((64, 400)) * groups[np.arange(64) % topics]
    values = np.floor(rnd.random((8192, 400)) * 1000) * groups[np.arange(8192) % topics]
    scored = []

    class Counted(search.Best):
        def add(self, items, scores, ids):
            scored.append(scores.size)
            super().add(items, scores, ids)

    best = Counted(64, 5, float)
    search._search(best, *search.item_tree(wanted), values, np.arange(8192))
    assert np.allclose(np.sort(best.scores), np.sort(np.sort(wanted @ values.T)[:, -5:]))
    assert sum(scored) < 0.2 * 64 * 8192


def test_query_equals_scores_of_all_pairs(spark, sf0001):
    rows = {n: [tuple(r) for r in read_corpus(spark, sf0001, n).select(i, "text").collect()]
            for n, i in (("documents", "doc_id"), ("benchmark", "item_id"))}
    assert order(search.ranked_documents(spark, sf0001).collect()) == order(
        expected(rows["documents"], rows["benchmark"]))
