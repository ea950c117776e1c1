"""The approximate jobs stay within their stated error against exact counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from starboard.plans import full_history


@pytest.fixture(scope="module")
def rows(sf001):
    return pq.read_table(f"{sf001}/game_reviews.parquet",
                         columns=["asin", "reviewerID", "overall"]).to_pylist()


def test_distinct_reviewers_within_error(spark, sf001, rows):
    exact = defaultdict(set)
    count = Counter()
    for r in rows:
        if r["asin"] is not None:
            count[r["asin"]] += 1
            if r["reviewerID"] is not None:
                exact[r["asin"]].add(r["reviewerID"])
    got = {r["asin"]: r for r in full_history.approx_distinct_reviewers(spark, sf001).collect()}
    assert set(got) == set(count)
    for asin, r in got.items():
        n = len(exact[asin])
        assert r["reviews"] == count[asin]
        assert abs(r["est_reviewers"] - n) <= max(1, 0.15 * n)


def test_median_within_rank_error(spark, sf001, rows):
    ratings = defaultdict(list)
    for r in rows:
        v = r["overall"]
        if r["asin"] is not None and v is not None and not math.isnan(v):
            ratings[r["asin"]].append(v)
    got = {r["asin"]: r for r in full_history.approx_rating_median(spark, sf001).collect()}
    assert set(got) == set(ratings)
    for asin, r in got.items():
        values = sorted(ratings[asin])
        n = len(values)
        assert r["rated"] == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["median_rating"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_products_within_bounds(spark, sf001, rows):
    n = len(rows)
    count = Counter(r["asin"] for r in rows)
    got = {r["asin"]: r["est_reviews"] for r in full_history.approx_top_products(spark, sf001)
           .collect()}
    for asin, c in count.items():
        if asin is not None and c >= 0.01 * n:
            assert asin in got
    for asin, est in got.items():
        assert count[asin] >= 0.005 * n
        assert abs(est - count[asin]) <= 0.005 * n
