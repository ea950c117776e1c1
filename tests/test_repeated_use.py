"""Jobs used more than once, and lines and times at the edge of what is accepted.

All staged lines here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starboard.functions.docs import parse_docs
from starboard.operators import stats
from starboard.operators.sketches import approx_distinct_reviewers
from starboard.plans import full_history, staged
from starboard.sources import files, tables
from starboard.plans.daily import TOP_SCHEMA

GOOD = '{"_id":"a","asin":"B1","unixReviewTime":86400}'


@pytest.mark.parametrize("line, reason", [
    (GOOD, None), (f" {GOOD}\n", None), (GOOD + "] junk", "malformed"), (GOOD + "],[1", "malformed"),
    (GOOD + "} junk", "malformed"), (GOOD + ',"x":{}', "malformed"), (GOOD + "," + GOOD, "malformed"),
    (GOOD[:-1] + ',"asin":"B2"}', None), (f"[{GOOD}]", "malformed"), ("{}", "missing_id"), ("", "malformed")])
def test_a_line_is_one_object(spark, line, reason):
    row = parse_docs(spark.createDataFrame([(line,)], "doc string")).first()
    assert row.reason == reason
    if '"B2"' in line and reason is None:
        assert row.asin == "B2"


def deliver(rows, at):
    """Valid lines as staging keeps them."""
    return [(i, a, 4.0, t, dt.datetime(2016, 1, at)) for i, a, t in rows]


def test_a_review_that_moves_twice_leaves_no_trace(spark, out):
    """One review goes from product A to B and then, in a later delivery, to C."""
    fields = "_id string, asin string, overall double, unixReviewTime long"
    day = 86400
    reviews = spark.createDataFrame([("r1", "A", 5.0, day), ("r2", "A", 3.0, 2 * day), ("r3", "D", 1.0, day)], fields)
    steps = [deliver([("r1", "B", 3 * day)], 1), deliver([("r1", "C", 4 * day), ("r3", "A", day)], 2)]
    for name, keys, build in (("product_summary", ["asin"], stats.product_summary),
                              ("daily_partials", ["asin", "review_day"], stats.daily_partials)):
        state = {r[0]: tuple(r) for r in reviews.collect()}
        for rows in steps:
            lines = spark.createDataFrame(rows, f"{fields}, ingested_at timestamp").withColumn("doc_seq", F.lit(1))
            table = staged.refresh_table(spark, reviews, lines, out, name, keys, build)
            state |= {r[0]: r[:4] for r in rows}
            whole = build(spark.createDataFrame(list(state.values()), fields))
            assert sorted(map(str, table.collect())) == sorted(map(str, whole.collect()))


def test_a_refresh_makes_up_for_one_that_failed(spark, out, monkeypatch):
    """The first refresh stops after its merge, when the table is about to be written."""
    fields = "_id string, asin string, overall double, unixReviewTime long"
    reviews = spark.createDataFrame([("r1", "A", 5.0, 86400), ("r2", "B", 3.0, 86400)], fields)

    def refresh(rows, at):
        lines = spark.createDataFrame(deliver(rows, at), f"{fields}, ingested_at timestamp")
        table = staged.refresh_table(spark, reviews, lines.withColumn("doc_seq", F.lit(1)), out, "summary",
                                     ["asin"], stats.product_summary)
        return {r.asin: r.user_number for r in table.collect()}

    assert refresh([], 1) == {"A": 1, "B": 1}
    write = tables.overwrite_partitions

    def stop_at_summary(df, path, by):
        if path.endswith("/summary"):
            raise OSError("disk full")
        write(df, path, by)
    monkeypatch.setattr(tables, "overwrite_partitions", stop_at_summary)
    with pytest.raises(OSError):
        refresh([("r1", "C", 86400)], 2)
    monkeypatch.undo()
    assert refresh([("r3", "D", 86400)], 3) == {"B": 1, "C": 1, "D": 1}


def test_each_restated_date_has_its_own_snapshot(spark, sf001, out):
    restated = staged.restate_late_runs(spark, sf001, out)
    rows = restated.select("as_of", "position", "game_id", "avg_note", "user_number", "oldest_note", "latest_note")
    dates = sorted({r.as_of for r in rows.select("as_of").collect()})
    top = [c for c in rows.columns if c != "as_of"]

    def published(day):
        key = files.snapshot_relpath("daily_update", day, files.cutoff_epoch_value(day))
        return sorted(map(tuple, files.read_snapshot(spark, out, key, TOP_SCHEMA).select(*top).collect()))
    first, last = dates[0], dates[-1]
    for day in (first, last):
        assert published(day) == sorted(map(tuple, rows.where(F.col("as_of") == day).select(*top).collect()))
    before = published(first)
    files.publish_snapshots(rows.where(F.col("as_of") == last).limit(1), out, "daily_update")
    assert published(first) == before and len(published(last)) == 1


def test_a_row_lost_while_staging_fails_the_load(spark, sf0001, out, monkeypatch):
    whole = files.stage_json
    monkeypatch.setattr(files, "stage_json", lambda *a, **k: whole(*a, **k).limit(5))
    with pytest.raises(tables.LoadMismatch):
        full_history.raw_load(spark, sf0001, out_root=out)
    monkeypatch.undo()
    full_history.raw_load(spark, sf0001, out_root=out)
    assert tables.read_table(spark, out, "reviews_raw_report").first().ok


def test_a_time_in_microseconds_fails_no_job(spark, tmp_path, sf0001):
    line = json.dumps({"_id": "u", "asin": "B1", "unixReviewTime": 1_450_000_000_000_000})
    spark.createDataFrame([(1, "b", dt.datetime(2016, 3, 1), line)],
                          "doc_seq long, batch_name string, ingested_at timestamp, doc string") \
        .write.parquet(f"{tmp_path}/review_docs.parquet")
    spark.read.parquet(f"{sf0001}/dag_runs.parquet").write.parquet(f"{tmp_path}/dag_runs.parquet")
    assert staged.late_arrivals(spark, str(tmp_path)).count() == 0


def test_small_products_count_their_reviewers_well(spark):
    reviews = spark.range(200_000).selectExpr("cast(id div 10 AS string) AS asin", "concat('A', id) AS reviewerID")
    worst = approx_distinct_reviewers(reviews).select(F.max(F.abs(F.col("est_reviewers") - 10))).first()[0]
    assert worst <= 1
