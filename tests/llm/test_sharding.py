"""Shards hold every row once, in places without gaps."""

from collections import Counter, defaultdict

from starboard.llm.sharding import write_shards


def test_rows_are_dealt_evenly(corpus):
    shards = write_shards(corpus, shards=7, bucket_bytes=20_000)
    rows = shards.collect()
    assert Counter(map(str, shards.drop("slot", "shard").collect())) == Counter(map(str, corpus.collect()))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(7)]
    assert sum(sizes) == 301 and max(sizes) - min(sizes) <= 1
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert sum(a < b for a, b in zip(order, order[1:])) in range(110, 190)
    again = write_shards(corpus.repartition(3), shards=7, bucket_bytes=20_000).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}
    other = write_shards(corpus, shards=7, seed=2, bucket_bytes=20_000).collect()
    assert {(r.doc_id, r.slot) for r in other} != {(r.doc_id, r.slot) for r in rows}


def test_odd_rows(odd_corpus, empty_corpus):
    renamed = odd_corpus.withColumnRenamed("row", "slot")
    assert write_shards(renamed).count() == 7
    assert write_shards(renamed).columns.count("slot") == 1
    assert write_shards(empty_corpus).count() == 0
