"""Mixing against a plain sharing of the targets, and its own promises."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import starboard.llm.mixing as mixing
from starboard.llm.mixing import count_words, mix, mix_documents, permuted, source_targets


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        for s in above or free:
            target[s] = most * sizes[s] if above else share[s]
        if not above:
            break
        left -= sum(most * sizes[s] for s in above)
        free -= above
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500, None: 7}, {"a": 5}, {"a": 0, "b": 9}, {"z": 1, "é": 2, "Z": 3, "": 900, "y": 1}])
def test_targets_are_shared_until_none_is_above(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(plain_targets(sizes))


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_indexes_are_permuted(spark, n):
    rows = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5)).alias("p")).collect()
    assert sorted(r.p for r in rows) == list(range(n))
    assert n < 1000 or [r.p for r in rows] != list(range(n))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_takes_meet_the_targets(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    rows, parts = mix(corpus, count_words("text"))
    taken = {r.row: r.n for r in parts.groupBy("row").agg(F.sum("words").alias("n")).collect()}
    rows = rows.collect()
    by_source = {}
    for r in rows:
        assert r.size == len(words(r.doc.text)) and taken.get(r.row, 0) <= 3 * r.size
        got = by_source.setdefault(r.doc.source, [0, r.target])
        got[0] += taken.get(r.row, 0)
    assert all(n == round(target) for n, target in by_source.values())


def test_mixed_texts_are_parts_of_documents(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    texts = {r.doc_id: r.text for r in corpus.collect()}
    mixed = mix_documents(corpus)
    got = mixed.collect()
    assert mixed.dtypes == corpus.dtypes
    assert all(r.n_chars == len(r.text) for r in got)
    assert sum(len(words(r.text)) for r in got) == pytest.approx(sum(len(words(t)) for t in texts.values()), abs=5)
    whole = 0
    for r in got:
        whole += r.text == texts[r.doc_id]
        rest = iter(words(texts[r.doc_id]))
        assert all(w in rest for w in words(r.text))  # in order
    assert whole > len(got) / 4
    again = mix_documents(corpus.repartition(3))
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_texts_have_no_hidden_gaps(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    docs = spark.createDataFrame([(i, " ".join(f"{i}:{k}" for k in range(1000)), s) for i, s in enumerate("aabb")],
                                 "doc_id long, text string, source string")
    got = [[int(w.split(":")[1]) for w in words(r.text)] for r in mix_documents(docs).collect()]
    assert sum(map(len, got)) == pytest.approx(4000, abs=2)
    assert all(run == list(range(run[0], run[0] + len(run))) for run in got)


def test_shards_get_their_draw_of_each_source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    # Each document is one block, so every shard holds whole documents only.
    docs = spark.createDataFrame([(i, " ".join([f"w{i}"] * 50), "ab"[i % 2]) for i in range(800)],
                                 "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    drawn, laid = Counter(), Counter()
    for r in mixing.mixed_sources(spark, str(tmp_path)).collect():
        assert sum(s.words for s in r.shards) == r.taken
        drawn.update({("ab"[r.doc_id % 2], s.shard): s.words for s in r.shards})
    got = mix_documents(docs, shard="shard").collect()
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    for r in got:
        laid[r.source, r.shard] += len(words(r.text))
    for source, weight in (("a", 5), ("b", 2)):
        counts = [laid[source, k] for k in range(16)]
        mean = 40_000 * weight / 7 / 16
        assert len(set(counts)) > 4 and all(mean / 3 < n < 2.5 * mean for n in counts)
        assert sum(counts) == sum(drawn[source, k] for k in range(16))
    assert drawn == laid


def test_odd_rows(odd_corpus, empty_corpus):
    assert mix_documents(odd_corpus).count() > 0
    assert mix_documents(empty_corpus).count() == 0
    rows, parts = mix(empty_corpus, count_words("text"))
    assert rows.count() == parts.count() == 0
