"""Toxicity on made-up prose in which some documents carry insults."""

import random

import pytest

from starboard.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity

INSULTS = ["blockhead", "nitwit", "dunderhead", "numskull"]


@pytest.fixture(scope="module")
def labelled(spark):
    rnd = random.Random(5)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()
    rows = []
    for i in range(900):
        words = ["".join(rnd.choices(syllables, k=rnd.randrange(1, 5))) for _ in range(rnd.randrange(20, 250))]
        toxic = int(i % 6 == 0)
        for _ in range(toxic * (3 + len(words) // 30)):
            words.insert(rnd.randrange(len(words)), rnd.choice(INSULTS))
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_documents_are_told_apart(labelled):
    model = fit_toxicity(labelled, labelled.where("doc_id < 600"))
    scored = with_toxicity(labelled.where("doc_id >= 600"), model).collect()
    wrong = [r for r in scored if (r.score >= 0.5) != bool(r.toxic)]
    assert len(scored) == 300 and len(wrong) <= 9
    assert all(0 <= r.score <= 1 for r in scored)


def test_insults_made_of_common_syllables_are_found(spark):
    """Made-up words; only a word that begins with "kilomu" is an insult."""
    rnd, rows = random.Random(6), []
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()
    for i in range(1500):
        toxic = int(i % 6 == 0)
        words = ["".join(rnd.choices(syllables, k=rnd.randrange(1, 5))) for _ in range(rnd.randrange(60, 250))]
        for _ in range(3 + len(words) // 30):
            ends = rnd.choice(syllables)
            words.insert(rnd.randrange(len(words)), f"kilomu{ends}" if toxic else f"{ends}kilomu")
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = with_toxicity(docs.where("doc_id >= 900"), fit_toxicity(docs, docs.where("doc_id < 900"))).collect()
    assert sum(r.score >= 0.5 for r in scored if r.toxic) >= 90
    assert sum(r.score >= 0.5 for r in scored if not r.toxic) <= 15


def test_odd_rows(labelled, odd_corpus, empty_corpus):
    model = fit_toxicity(labelled, labelled)
    scored = with_toxicity(odd_corpus, model, name="size")
    assert scored.count() == 7 and scored.where("size < 0.5").count() == 7
    assert with_toxicity(empty_corpus, model).count() == 0
    assert fit_toxicity(empty_corpus, labelled) == ToxicityModel(0.0)
    assert fit_toxicity(labelled, labelled.where("toxic = 0")).score(b"any") == 0.0
    few = fit_toxicity(labelled, labelled.where("doc_id < 12"))
    assert 0 <= few.score(b"") <= 1
