"""Small tables for the corpus jobs; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_texts(n: int, seed: int = 7) -> list[str | None]:
    """Random prose with exact copies, near copies, blanks, nulls and one long text."""
    rnd = random.Random(seed)
    words = [f"w{i}" if i % 9 else f"é{i}Ü" for i in range(400)]
    texts: list[str | None] = [None, "", "  \n", "One", "a b c", "ONE", "x" * 3000]
    while len(texts) < n:
        kind, base = rnd.random(), [t for t in texts if t and len(t) > 200]
        if kind < 0.2 and base:
            texts.append(rnd.choice(base).upper().replace("É", "É"))
        elif kind < 0.4 and base:
            parts = rnd.choice(base).split(" ")
            parts[rnd.randrange(len(parts))] = "changed"
            texts.append(" ".join(parts))
        else:
            texts.append(" ".join(rnd.choices(words, k=rnd.randrange(1, 300))))
    texts[-1] = " ".join(rnd.choices(words, k=20_000))
    return texts


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents with unique ids, in no order of theirs."""
    rows = [(i * 11 % 301, t, "en", None if i % 11 == 0 else f"s{i % 4}", len(t or ""))
            for i, t in enumerate(make_texts(301))]
    return spark.createDataFrame(rows, DOC_SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def odd_corpus(spark):
    """Null and repeated ids, whole rows repeated, and columns named like results."""
    rows = [(1, "same text here now", 5), (1, "same text here now", 5), (None, "Same text here now", 6),
            (None, None, None), (2, "", 7), (2, "other", 8), (3, "same text here now", 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept long") \
        .selectExpr("*", "'x' AS fingerprint", "'y' AS size", "1 AS row", "'s' AS source",
                    "'en' AS lang", "0L AS n_chars")


@pytest.fixture(scope="session")
def empty_corpus(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
