"""Reviews without an asin, ratings that floats cannot add exactly, and other sources.

All reviews here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starboard.plans import daily, full_history, stays
from starboard.schemas import REVIEW_SCHEMA
from starboard.sources.collection import read_reviews

DAY = 86400


def write(spark, folder, rows, runs=()):
    """Reviews of (_id, asin, overall, unixReviewTime) and a run calendar."""
    known = spark.createDataFrame(rows, "_id string, asin string, overall double, unixReviewTime long")
    known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in REVIEW_SCHEMA]).write.parquet(f"{folder}/game_reviews.parquet")
    spark.createDataFrame([(f"r{i}", "daily_update_dag", t, "scheduled", "success") for i, t in enumerate(runs)],
                          "run_id string, dag_id string, logical_date timestamp, run_type string, state string") \
        .write.parquet(f"{folder}/dag_runs.parquet")
    return str(folder)


def test_reviews_without_an_asin(spark, tmp_path):
    """They belong to no product, and fail a ranking that they could change."""
    folder = write(spark, tmp_path, [("a", "B1", 4.0, 17000 * DAY), ("b", None, 5.0, 17000 * DAY)])
    for job, key in ((full_history.project_alias_job, "game_id"), (full_history.cast_integer, "asin"),
                     (daily.trailing_window_summary, "asin")):
        assert [r[key] for r in job(spark, folder).collect()] == ["B1"]
    with pytest.raises(Exception, match="asin"):
        daily.sort_asc(spark, folder).collect()


@pytest.mark.parametrize("k", [1, 15])
def test_stays_are_ranked_by_exact_means(spark, tmp_path, k):
    """A and B both have the mean 0.2 once the rating of 0.1 has left the window of B."""
    runs = [dt.datetime(2016, 1, 1), dt.datetime(2016, 1, 2), dt.datetime(2016, 1, 3)]
    rows, last = [], 16801 * DAY  # 2016-01-01
    for asin, ratings in (("A", [0.2]), ("B", [0.1, 0.2, 0.2, 0.2])):
        for i, rating in enumerate(ratings):
            gone = rating == 0.1  # seen by the first run only
            time = 16617 * DAY + 1 if gone else last - 9 * DAY
            rows.append((f"{last - 8 * DAY:08x}{asin}{i:015d}", asin, rating, time))
    got = {(r.asin, r.entered): r.best_rank for r in stays.leaderboard_stays(
        spark, write(spark, tmp_path, rows, runs), k).collect()}
    assert got[("A", runs[0].date())] == 1
    assert [key for key in got if key[0] == "B"] == ([("B", runs[0].date())] if k > 1 else [])


def test_infinite_ratings_do_not_fail_stays(spark, tmp_path):
    day = 16790 * DAY
    rows = [(f"{day:08x}{i:016d}", asin, rating, day) for i, (asin, rating) in enumerate(
        [("A", float("inf")), ("B", 5.0), ("C", -float("inf")), ("D", None), ("E", float("nan"))])]
    got = stays.leaderboard_stays(spark, write(spark, tmp_path, rows, [dt.datetime(2016, 1, 1)])).collect()
    assert {r.asin: r.best_rank for r in got} == {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5}


def test_reviews_of_another_format(spark, sf0001, tmp_path):
    """The daily ranking and the raw load of a JSON export equal those of the collection."""
    read_reviews(spark, f"{sf0001}/game_reviews.parquet").write.json(str(tmp_path / "export"))
    export = read_reviews(spark, str(tmp_path / "export"), "json", {"allowNonNumericNumbers": "true"})
    nowhere = str(tmp_path)
    assert daily.daily_top15(spark, nowhere, reviews=export).collect() == daily.daily_top15(spark, sf0001).collect()
    assert full_history.raw_load(spark, nowhere, reviews=export).count() == export.count()


def test_a_large_group_of_copies_is_split(spark):
    """A third of all reviews repeat one: the join that finds them is divided among tasks."""
    from starboard.operators.duplicates import duplicate_members
    rows = spark.range(60_000).selectExpr(
        "sha2(cast(id AS string), 512) AS _id", "if(id % 3 = 0, 'hot', cast(id AS string)) AS asin",
        "'R' AS reviewerID", "0L AS unixReviewTime")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        members = duplicate_members(rows)
        assert len(members.collect()) == 20_000
        assert "skew=true" in members._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
