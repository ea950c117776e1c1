"""SimHash groups against all pairs of fingerprints."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from starboard.llm.simhash import (
    _components, connect, drop_near_duplicates, mark_near_duplicates, near_fingerprints, simhash,
)


def plain_simhash(text, width):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))] if words else []
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, 42) >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))


def plain_components(fps, radius):
    """Smallest position linked to each fingerprint, from all pairs."""
    label = list(range(len(fps)))
    while True:
        new = [min(label[j] for j, g in enumerate(fps) if (f ^ g).bit_count() <= radius) for f in fps]
        if new == label:
            return label
        label = new


def test_groups_match_all_pairs(corpus):
    rows = sorted(corpus.collect(), key=lambda r: r.doc_id)
    fps = [plain_simhash(r.text, 4) for r in rows]
    labels = plain_components(fps, 4)
    expected = {(r.doc_id, f"{f:016x}", rows[k].doc_id) for r, f, k in zip(rows, fps, labels, strict=True)}
    assert {tuple(r) for r in mark_near_duplicates(corpus).collect()} == expected


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_every_close_pair_is_joined(spark, monkeypatch, radius):
    """Chains and clusters of close values, dealt over many cells and split for memory."""
    import starboard.llm.simhash as module
    monkeypatch.setattr(module, "VARIANTS_PER_CELL", 20_000)
    rnd = random.Random(radius)
    fps = [rnd.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        flips = rnd.sample(range(64), rnd.randrange(1, 7))
        fps.append(rnd.choice(fps) ^ sum(1 << b for b in flips))
    fps = list(dict.fromkeys(fps))
    signed = [int(x) for x in np.array(fps, np.uint64).view(np.int64)]
    df = spark.createDataFrame([(f, i) for i, f in enumerate(signed)], "fp long, best long")
    got = {r.fp: r.best for r in _components(df, radius).collect()}
    assert [got[f] for f in signed] == plain_components(fps, radius)
    assert near_fingerprints(df.select("fp").where("false"), radius).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert connect(links).selectExpr("count(*)", "max(root)").first() == (300, 0)


def test_one_of_each_group_stays(corpus, odd_corpus, empty_corpus):
    marked = mark_near_duplicates(corpus)
    stays = drop_near_duplicates(corpus)
    assert stays.dtypes == corpus.dtypes
    assert ({r.doc_id for r in stays.collect()}
            == {r.component_id for r in marked.collect()})
    assert drop_near_duplicates(odd_corpus).count() == 3
    assert mark_near_duplicates(odd_corpus).count() == 7
    assert mark_near_duplicates(empty_corpus).count() == 0
    assert drop_near_duplicates(empty_corpus).count() == 0


def test_simhash_of_few_words():
    assert simhash(b" \n", 4) == 0
    assert simhash("É a".encode(), 4) == xxhash.xxh64_intdigest("É a".encode(), 42)
