"""Streaming jobs: any split into micro-batches, restarts and replays give the
batch result, and no row counts twice."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
from compare import rows_of_arrow, sorted_rows
from pyspark.sql import functions as F

from starboard.plans import daily, full_history, staged
from starboard.schemas import REVIEW_DOCS_SCHEMA, REVIEW_SCHEMA
from starboard.sources import tables
from starboard.streaming import docs as stream_docs
from starboard.streaming import reviews as stream_reviews


def split_files(src: str, folder, parts: int, reverse: bool = False) -> list[str]:
    """Write the table at ``src`` as ``parts`` files under ``folder``; return their paths."""
    table = pq.read_table(src)
    n = table.num_rows
    folder.mkdir(parents=True, exist_ok=True)
    paths = []
    bounds = [(i * n // parts, (i + 1) * n // parts) for i in range(parts)]
    if reverse:
        bounds = bounds[::-1]
    for i, (lo, hi) in enumerate(bounds):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(str(path))
    return paths


def same_rows(a, b) -> bool:
    return sorted_rows(rows_of_arrow(a.toArrow())) == sorted_rows(rows_of_arrow(b.toArrow()))


def test_summary_survives_restart(spark, sf001, tmp_path):
    src = tmp_path / "in"
    staged_files = tmp_path / "later"
    split_files(f"{sf001}/game_reviews.parquet", staged_files, 4, reverse=True)
    src.mkdir()
    root = str(tmp_path / "out")
    moved = sorted(staged_files.iterdir())
    for f in moved[:2]:
        f.rename(src / f.name)
    stream_reviews.run_product_summary(spark, str(src), root, 1, fold_every=3)
    for f in moved[2:]:
        f.rename(src / f.name)
    got = stream_reviews.run_product_summary(spark, str(src), root, 1, fold_every=3)
    assert same_rows(got, full_history.product_summary(spark, sf001))
    # Running again with nothing new changes nothing.
    again = stream_reviews.run_product_summary(spark, str(src), root, 1, fold_every=3)
    assert same_rows(again, got)


def test_leaderboard_equals_batch(spark, sf001, tmp_path):
    src = tmp_path / "in"
    split_files(f"{sf001}/game_reviews.parquet", src, 5, reverse=True)
    got = stream_reviews.run_leaderboard(spark, str(src), str(tmp_path / "out"),
                                         "2015-01-02", max_files_per_trigger=2, fold_every=2)
    want = daily.winners(daily.inputs.reviews(spark, sf001), "2015-01-02").select(
        *daily.TOP_FIELDS)
    assert same_rows(got, want)


def test_sums_count_each_batch_once(spark, tmp_path):
    """Batches are replayed before and after the sums are added up. The reviews are made up."""
    root = str(tmp_path / "t")
    one = stream_reviews.product_partials(
        spark.createDataFrame([("A", 4.0, 86400)], "asin string, overall double, unixReviewTime long"))
    for batch_id in (0, 0, 1, 1, 2, 2, 3, 4):
        stream_reviews.add_batch(one, root, "sums", ["asin"], batch_id, fold_every=2)
        sums = stream_reviews.read_partials(spark, root, "sums", one.schema)
        assert sum(r.reviews for r in sums.collect()) == batch_id + 1
        assert sums.count() <= 2


def test_replayed_batch_adds_nothing(spark, tmp_path):
    root = str(tmp_path / "t")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert tables.append_batch(df, root, "log", 0)
    assert not tables.append_batch(df, root, "log", 0)
    assert tables.append_batch(df, root, "log", 1)
    assert tables.read_appended(spark, root, "log", df.schema).count() == 4


def test_doc_streams_equal_batch(spark, sf001, tmp_path):
    src = tmp_path / "docs"
    split_files(f"{sf001}/review_docs.parquet", src, 4, reverse=True)
    ingest = stream_docs.run_doc_ingest(spark, str(src), str(tmp_path / "ingest"), 1)
    assert same_rows(ingest, staged.ingest_review_docs(spark, sf001, str(tmp_path / "b1")))

    dedup = stream_docs.run_doc_dedup(spark, str(src), str(tmp_path / "dedup"), 1)
    docs = pq.read_table(f"{sf001}/review_docs.parquet").to_pylist()
    first = {}
    for d in docs:
        if d["doc"] not in first or d["doc_seq"] < first[d["doc"]]:
            first[d["doc"]] = d["doc_seq"]
    assert sorted(r["doc_seq"] for r in dedup.collect()) == sorted(first.values())

    merged = stream_docs.run_doc_merge(spark, str(src), full_history.inputs.reviews(spark, sf001),
                                       str(tmp_path / "merge"), 1)
    assert same_rows(merged, staged.merge_review_docs(spark, sf001, str(tmp_path / "b2")))


def test_batch_and_streamed_merges_share_one_collection(spark, tmp_path):
    """Merges by batch, stream and batch again into one folder: the latest delivery always
    wins, and only its month is written again. The reviews and lines are made up."""
    first, last, odd = "495c31dd" + "0" * 16, "5685c838" + "0" * 16, "no-object-id"
    reviews = spark.createDataFrame([(i, 1.0) for i in (first, last, odd)], "_id string, overall double").select(
        *[F.col(c) if c in ("_id", "overall") else F.lit(None).cast(REVIEW_SCHEMA[c].dataType).alias(c)
          for c in REVIEW_SCHEMA.fieldNames()])
    src, root, seq = tmp_path / "lines", str(tmp_path / "merged"), iter(range(99))

    def lines(*rows):
        made = [(next(seq), "b", dt.datetime(2016, 1, day), json.dumps(
            {"_id": i, "asin": "A", "unixReviewTime": 86400, "overall": rating})) for i, rating, day in rows]
        return spark.createDataFrame(made, REVIEW_DOCS_SCHEMA)

    def ratings(table):
        return {r[0]: r.overall for r in table.collect()}

    def batch(*rows):
        valid = staged.valid_reviews(staged.parsed_lines(lines(*rows)))
        return ratings(staged.merge_into_table(spark, reviews, valid, root))

    def stream(*rows):
        lines(*rows).write.mode("append").parquet(str(src))
        return ratings(stream_docs.run_doc_merge(spark, str(src), reviews, root))

    assert batch((first, 2.0, 5)) == {first: 2.0, last: 1.0, odd: 1.0}
    untouched = {f.name for f in (tmp_path / "merged/collection/inserted=2016-01").iterdir()}
    assert stream((first, 3.0, 6), (odd, 3.0, 6)) == {first: 3.0, last: 1.0, odd: 3.0}
    assert batch((first, 4.0, 4), (odd, 4.0, 7)) == {first: 3.0, last: 1.0, odd: 4.0}
    assert {f.name for f in (tmp_path / "merged/collection/inserted=2016-01").iterdir()} == untouched
    assert stream((last, 5.0, 8)) == {first: 3.0, last: 5.0, odd: 4.0}
    assert batch((last, 6.0, 9)) == batch() == {first: 3.0, last: 6.0, odd: 4.0}
