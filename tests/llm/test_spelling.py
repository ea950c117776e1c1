"""Spelling variants against a comparison of all pairs; the words are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from starboard.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_forms(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    rnd = random.Random(3)
    words = {"".join(rnd.choices("abcdeé", k=rnd.randrange(6, 9))) for _ in range(700)}
    words |= {"𝒳bcdef", "𝒴bcdef", "bcdefa"}
    return {w: rnd.choice([5, 5, 6, 30, 200, 1001, 6000]) for w in sorted(words)}


@pytest.mark.parametrize("tile", [2048, 7])
def test_forms_equal_a_comparison_of_all_pairs(spark, counts, tile, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", tile)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling.variant_forms(words).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == expected_forms(counts)


def test_chains_of_forms_lead_to_one_root(spark):
    counts = {"a" * i + "b" * (12 - i): 5 * 6 ** i for i in range(10)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: r.root for r in spelling.variant_forms(words).collect()}
    assert set(got.values()) == {"a" * 9 + "b" * 3}


def test_words_of_documents(spark, corpus, odd_corpus, empty_corpus):
    def expected(rows) -> Counter:
        out = Counter()
        for doc_id, text in rows:
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
                h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
                if h % 3 == 0:
                    run = run[:h % len(run)] + run[h % len(run) + 1:]
                if len(run) >= 4:
                    out[run] += 1
        return out

    texts = [(1, "Ünder ÜNDER under thisIsLong x1yzzz"), (2, None), (None, "lonely Words"), (3, "")]
    docs = spark.createDataFrame(texts * 2, "doc_id long, text string")
    for frame in (docs, corpus, odd_corpus):
        got = spelling.corpus_words(frame, one_in=3, shortest=4)
        assert dict(got.collect()) == expected(frame.select("doc_id", "text").collect())
    assert spelling.variant_forms(spelling.corpus_words(empty_corpus)).count() == 0


def test_query_counts_every_word_once(spark, sf0001):
    got = spelling.spelling_variants(spark, sf0001).toPandas()
    assert list(got.columns) == ["word", "form", "root", "n", "n_near", "form_n"]
    assert got.word.is_unique and (got.n >= 5).all() and (got.word.str.len() >= 6).all()
    assert {tuple(None if x != x else x for x in r) for r in got.astype(object).itertuples(index=False)} \
        == expected_forms(dict(zip(got.word, got.n)))
