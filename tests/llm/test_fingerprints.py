"""Document digests against a plain reading of the same rules."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import starboard.llm.fingerprints as module
from starboard.llm.fingerprints import as_text, digests, entropy_classes, fingerprint_neighbours, likeness


def test_entropy_matches_a_count():
    data = np.frombuffer((b"aaaa" * 40 + bytes(range(200)) + b"ab" * 50 + "é€ some words".encode() * 9), np.uint8)
    got = entropy_classes(data)
    for at in range(0, len(data) - 63, 7):
        counts = Counter(data[at:at + 64].tolist())
        spread = sum(int(module.WEIGHT[n]) for n in counts.values())
        assert got[at] == (module.WEIGHT[64] - spread) * 255 // module.WEIGHT[64]
    assert len(entropy_classes(data[:63])) == 0


def test_digests_do_not_depend_on_neighbours_or_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    texts = [rng.integers(97, 120, n).astype(np.uint8).tobytes() for n in (0, 1, 63, 64, 65, 200, 5000, 30_000)]
    ranks = rng.permutation(256)
    together = [as_text(d) for d in digests(texts, ranks)]
    assert together == [as_text(digests([t], ranks)[0]) for t in texts]
    monkeypatch.setattr(module, "BLOCK", 700)
    assert together == [as_text(d) for d in digests(texts, ranks)]
    assert together[0] == "" and len(set(together)) == len(texts)


def plain_digest(text: bytes, ranks) -> bytes:
    """The rules read one by one: every window of 64 features votes for its rarest."""
    features = [text[i:i + 64] for i in range(len(text) - 63)]
    spread = [sum(int(module.WEIGHT[n]) for n in Counter(f).values()) for f in features]
    rank = [int(ranks[(module.WEIGHT[64] - s) * 255 // module.WEIGHT[64]]) for s in spread]
    votes = Counter(min(range(max(first, 0), min(first + 64, len(features))), key=lambda i: (rank[i], i))
                    for first in range(-63, len(features)) if features)
    chosen = sorted(i for i, n in votes.items() if n >= module.POPULAR) or [0] * bool(text)
    hashes = list(dict.fromkeys(xxhash.xxh64_intdigest(text[i:i + 64]) for i in chosen))
    filters = b""
    for at in range(0, len(hashes), module.FILTER_FEATURES):
        bits = ["0"] * module.FILTER_BITS
        for h in hashes[at:at + module.FILTER_FEATURES]:
            for k in range(module.HASHES):
                bits[(h >> 11 * k) % module.FILTER_BITS] = "1"
        filters += int("".join(bits), 2).to_bytes(module.FILTER_BITS // 8)
    return filters


def test_digests_equal_a_plain_reading_of_the_rules():
    rng = np.random.default_rng(4)
    words = [rng.integers(97, 123, n).astype(np.uint8).tobytes() for n in rng.integers(1, 9, 80)]
    texts = [b" ".join(rng.choice(words, n)) for n in (0, 3, 11, 40, 900, 4000)]
    texts += ["é€ über ".encode() * 30, b"a" * 500]
    ranks = rng.permutation(256)
    assert [d.tobytes() for d in digests(texts, ranks)] == [plain_digest(t, ranks) for t in texts]


def test_likeness():
    rng = np.random.default_rng(2)
    a, b = (rng.integers(97, 123, 40_000).astype(np.uint8).tobytes() for _ in range(2))
    one, two, half, none = digests([a, b, a[:20_000] + b[:20_000], b""], np.arange(256))
    assert likeness(one, one) == likeness(none, none) == 1 and likeness(one, none) == 0
    assert likeness(one, two) < 0.1 and 0.35 < likeness(one, half) < 0.7


def test_neighbours_follow_by_id(corpus):
    rows = {r.doc_id: r for r in fingerprint_neighbours(corpus).collect()}
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    order = sorted(texts, reverse=True)
    assert rows.keys() == texts.keys()
    by_text = {}
    for doc_id, following in zip(order, order[1:] + order[:1], strict=True):
        text, row = texts[doc_id], rows[doc_id]
        half = len(text) // 2
        changed = text[:len(text) - half] + texts[following][:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        if changed == text:
            assert row.near_edited == 1 and row.edited_fingerprint == row.fingerprint


@pytest.mark.parametrize("n", [1, 2])
def test_one_document_follows_itself(spark, n):
    docs = spark.createDataFrame([(1, "ab" * 50)] * n, "doc_id long, text string")
    assert [r.near_next for r in fingerprint_neighbours(docs).collect()] == [1.0] * n


def test_odd_rows(odd_corpus, empty_corpus):
    assert fingerprint_neighbours(odd_corpus).count() == 7
    assert fingerprint_neighbours(empty_corpus).count() == 0
