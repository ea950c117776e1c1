"""The dense core and steady periods against plain loops; small histories are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from starboard.plans import behaviour
from starboard.sources import tables


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def plain_core(rows, k):
    kept = [r for r in rows if r["asin"] is not None and r["reviewerID"] is not None]
    while True:
        products, reviewers = defaultdict(set), defaultdict(set)
        for r in kept:
            products[r["reviewerID"]].add(r["asin"])
            reviewers[r["asin"]].add(r["reviewerID"])
        some = [r for r in kept if len(products[r["reviewerID"]]) >= k and len(reviewers[r["asin"]]) >= k]
        if len(some) == len(kept):
            return some
        kept = some


@pytest.mark.parametrize("k", [2, 5])
def test_core_equals_a_plain_loop(spark, folder, k):
    got = behaviour.core_reviews(spark, folder, k)
    rows = spark.read.parquet(f"{folder}/game_reviews.parquet").select(*got.columns).collect()
    assert sorted(map(str, got.collect())) == sorted(map(str, plain_core(rows, k)))


def test_core_unravels_a_long_chain(spark, out):
    """One weak end makes every link of the chain fall, one after the other."""
    chain = [(f"r{i}", f"p{i + j}") for i in range(6) for j in (0, 1)]
    square = [(r, p) for r in ("a", "b") for p in ("x", "y")]
    pairs = spark.createDataFrame(chain + square, "reviewerID string, asin string")
    assert sorted(map(tuple, behaviour.core_pairs(pairs, 2, out).collect())) == square


def test_trusted_ratings_equal_a_plain_loop(spark, folder, out):
    pairs = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/game_reviews.parquet").select("reviewerID", "asin", "overall").collect():
        if None not in tuple(r) and math.isfinite(r.overall):
            pairs[r.reviewerID, r.asin].append(r.overall)
    ratings = {key: sum(x) / len(x) for key, x in pairs.items()}
    trust, scores, moved = defaultdict(lambda: 1.0), {}, 1.0
    while moved > 1e-6:
        sums = defaultdict(lambda: [0.0, 0.0, 0.0, 0])
        for (reviewer, asin), x in ratings.items():
            sums[asin] = [a + b for a, b in zip(sums[asin], (trust[reviewer] * x, trust[reviewer], x, 1))]
        new = {asin: total / weight for asin, (total, weight, _, _) in sums.items()}
        moved = max(abs(new[a] - scores.get(a, 9e9)) for a in new)
        scores, apart = new, defaultdict(lambda: [0, 0.0])
        for (reviewer, asin), x in ratings.items():
            apart[reviewer] = [apart[reviewer][0] + 1, apart[reviewer][1] + (x - scores[asin]) ** 2]
        trust = {r: (n + 10) / (s + 10) for r, (n, s) in apart.items()}
    got = {r.asin: r for r in behaviour.trusted_ratings(spark, folder, out).collect()}
    assert got.keys() == scores.keys()
    for asin, r in got.items():
        assert r.trusted_note == pytest.approx(scores[asin], abs=1e-5)
        assert (r.plain_note, r.reviewers) == (pytest.approx(sums[asin][2] / sums[asin][3]), sums[asin][3])
    kept = {r.reviewerID: r.trust for r in tables.read_table(spark, out, "reviewer_trust").collect()}
    assert kept == pytest.approx(trust, abs=1e-4)


def test_rounds_of_trust_shuffle_numbers_not_keys(spark, folder, out, monkeypatch):
    settle, seen = behaviour.settle_scores, []
    monkeypatch.setattr(behaviour, "settle_scores", lambda ratings, root: seen.append(ratings) or settle(ratings, root))
    result = behaviour.trusted_ratings(spark, folder, out)
    assert dict(seen[0].dtypes) == {"reviewerID": "bigint", "asin": "bigint", "rating": "double"}
    assert dict(result.dtypes)["asin"] == "string"


def cost(ratings, starts, penalty):
    total = 0.0
    for a, b in zip(starts, [*starts[1:], len(ratings)]):
        flat = [x for day in ratings[a:b] for x in day]
        mean = sum(flat) / len(flat)
        total += sum((x - mean) ** 2 for x in flat) + penalty
    return total


def test_periods_equal_the_best_of_all_divisions():
    rnd = random.Random(2)
    for _ in range(120):
        days = [[rnd.randrange(1, 6) for _ in range(rnd.randrange(1, 4))] for _ in range(rnd.randrange(1, 9))]
        penalty = rnd.choice([0.5, 2, 4])
        found = behaviour.steady_periods(np.array([len(d) for d in days]), np.array([sum(d) for d in days], float),
                                         np.array([sum(x * x for x in d) for d in days], float), penalty)
        all_starts = [(0, *more) for n in range(len(days)) for more in itertools.combinations(range(1, len(days)), n)]
        least = min(cost(days, s, penalty) for s in all_starts)
        equal = [s for s in all_starts if cost(days, s, penalty) < least + 1e-6]
        assert found == min(equal, key=lambda s: (len(s), s))


def test_planted_shifts_are_found_on_their_day(spark, tmp_path):
    day, rows = 86_400, []
    for at in range(300):
        rating = 5.0 if at < 120 else 1.0 if at < 200 else 4.0
        rows += [("shifts", rating, at * day + 5), ("steady", 3.0, at * day), ("odd", float("nan"), at * day)]
    rows += [("steady", math.inf, 0), ("steady", None, 0), (None, 1.0, 0), ("steady", 3.0, None)]
    table = spark.createDataFrame(rows, "asin string, overall double, unixReviewTime long")
    table.write.parquet(f"{tmp_path}/game_reviews.parquet")
    got = behaviour.rating_shifts(spark, str(tmp_path)).orderBy("asin", "period").collect()

    def date(n):
        return dt.date(1970, 1, 1) + dt.timedelta(n)
    assert list(map(tuple, got)) == [
        ("shifts", 1, date(0), date(119), 5.0, 120, None), ("shifts", 2, date(120), date(199), 1.0, 80, -4.0),
        ("shifts", 3, date(200), date(299), 4.0, 100, 3.0), ("steady", 1, date(0), date(299), 3.0, 300, None)]


def test_every_rating_lies_in_one_period(spark, folder):
    got = behaviour.rating_shifts(spark, folder).toPandas()
    rows = spark.read.parquet(f"{folder}/game_reviews.parquet").where(
        "asin IS NOT NULL AND unixReviewTime IS NOT NULL AND abs(overall) < double('infinity')")
    assert got.ratings.sum() == rows.count()
    assert got.groupby("asin").period.max().sum() == len(got)
