"""The queries over whole corpus tables, column by column against plain Python."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starboard.llm import personal_data, sharding, toxicity, warc
from starboard.llm.tables import read_corpus

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


@pytest.fixture(scope="module")
def documents(spark, sf0001) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in read_corpus(spark, sf0001, "documents").collect()}


def passes(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_of_every_document(spark, sf0001, documents):
    got = personal_data.personal_data(spark, sf0001).collect()
    assert {r.doc_id for r in got} == set(documents) and len(got) == len(documents)
    for r in got:
        spans = [(kind, *m.span()) for kind, pattern in BASE.items()
                 for m in re.finditer(pattern, documents[r.doc_id]) if passes(kind, m[0])]
        counts = Counter(kind for kind, *_ in spans)
        assert [r[f"n_{kind}"] for kind in BASE] == [counts[kind] for kind in BASE]
        written = [":".join(map(str, s)) for s in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        everything = r.spans.split(",") if r.spans else []
        assert set(written) <= set(everything)
        assert everything == sorted(everything, key=lambda s: (
            list(BASE).index(s.split(":")[0]), int(s.split(":")[1])))


def test_what_each_page_became(spark, sf0001):
    pages = {r.page_id: (r.html or "").encode() for r in read_corpus(spark, sf0001, "pages").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    got = warc.archived_pages(spark, sf0001).collect()
    assert {tuple(r[c] for c in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
            for r in got} == {
        (i, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(),
         "response" if first[html] == i else "revisit", None if first[html] == i else first[html])
        for i, html in pages.items()}
    assert len(got) == len(pages)


def test_shards_hold_every_document_once(spark, sf0001, documents):
    got = sharding.shuffled_shards(spark, sf0001).collect()
    assert {r.doc_id for r in got} == set(documents) and len(got) == len(documents)
    slots = defaultdict(list)
    for r in got:
        text = documents[r.doc_id].encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "rows", None)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_held_out_labels_teach_nothing(spark, sf0001, tmp_path, documents):
    """Scores stay the same when the labels kept for testing are turned round."""
    labels = read_corpus(spark, sf0001, "labels")
    read_corpus(spark, sf0001, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("toxic", F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1 - F.col("toxic"))
                      .otherwise(F.col("toxic"))).write.parquet(f"{tmp_path}/labels.parquet")
    got, turned = (sorted(map(tuple, toxicity.toxicity_scores(spark, d).select(
        "doc_id", "held_out", "score", "predicted").collect())) for d in (sf0001, str(tmp_path)))
    assert got == turned and [r[0] for r in got] == sorted(documents)
    assert all(held == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.5)
               for i, held, score, predicted in got)
