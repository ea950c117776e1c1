"""What reviewers and their ratings do: the dense core, the rating before each review, trust
in reviewers, and periods of steady rating."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.operators.ranking import dense_ids
from starboard.plans import inputs
from starboard.sources import tables

#: Ratings' worth of doubt about a reviewer, and the largest change of a settled score.
DOUBT, SETTLED = 10, 1e-6
#: Totals of two divisions closer than this are equal.
TIE = 1e-6
PERIODS = T.ArrayType(T.StructType([
    T.StructField("started", T.LongType()), T.StructField("ended", T.LongType()),
    T.StructField("total", T.DoubleType()), T.StructField("ratings", T.LongType())]))


def _day(time: str = "unixReviewTime"):
    """The UTC day of epoch seconds, as days since 1970."""
    return F.floor(F.col(time) / 86_400)


def _finite(rating: str = "overall"):
    """The rating, null if it is missing, NaN or infinite."""
    return F.when(F.abs(rating) < float("inf"), F.col(rating))


# ---------------------------------------------------------------- dense core

def _with_many(pairs: DataFrame, key: str, k: int) -> DataFrame:
    """The pairs whose ``key`` occurs in at least ``k`` of them."""
    many = pairs.groupBy(F.col(key).alias("__key")).count().where(F.col("count") >= k)
    # Null-safe equality shuffles both sides anew, which lets Spark split a hot product.
    return pairs.join(many, F.col(key).eqNullSafe(F.col("__key")), "left_semi")


def core_pairs(pairs: DataFrame, k: int, root: str) -> DataFrame:
    """The largest part of distinct (reviewerID, asin) pairs in which every reviewer and
    every product has at least ``k``.

    Each round drops all reviewers and then all products with fewer; what they leave behind
    may have too few in turn, so rounds go on until one drops nothing. Every round is
    written out, and reads only what the one before kept.
    """
    pairs = tables.write_table(pairs, root, "core_pairs")
    left, before = pairs.count(), None
    while left != before:
        pairs = tables.write_table(_with_many(_with_many(pairs, "reviewerID", k), "asin", k), root, "core_pairs")
        left, before = pairs.count(), left
    return pairs


def core_reviews(spark: SparkSession, data_dir: str, k: int = 5, out_root: str | None = None) -> DataFrame:
    """The reviews of the dense core: every reviewer in it reviewed at least ``k`` of its
    products, and every product has at least ``k`` of its reviewers."""
    root = inputs.output_root(spark, "core_reviews", out_root)
    reviews = inputs.reviews(spark, data_dir).select("_id", "reviewerID", "asin", "overall", "unixReviewTime")
    core = core_pairs(reviews.select("reviewerID", "asin").dropna().distinct(), k, root)
    # A review whose reviewer and product are both in the core is in it too.
    return reviews.join(core.select("reviewerID").distinct(), "reviewerID", "left_semi").join(
        core.select("asin").distinct(), "asin", "left_semi").select(*reviews.columns)


# ---------------------------------------------------------------- earlier ratings

def rating_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each review, how many its product had on earlier days and their mean rating.

    Running sums go over one row for each product and day, however many reviews it has.
    """
    reviews = inputs.reviews(spark, data_dir).where("asin IS NOT NULL AND unixReviewTime IS NOT NULL").select(
        "_id", "asin", _day().alias("day"), _finite().alias("rating"))
    days = reviews.groupBy("asin", "day").agg(
        F.sum("rating").alias("total"), F.count("rating").alias("rated"), F.count(F.lit(1)).alias("reviews"))
    earlier = Window.partitionBy("asin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        F.col("asin").alias("__asin"), F.col("day").alias("__day"),
        F.try_divide(F.sum("total").over(earlier), F.sum("rated").over(earlier)).alias("note_before"),
        F.coalesce(F.sum("reviews").over(earlier), F.lit(0)).alias("reviews_before"))
    same = F.col("asin").eqNullSafe(F.col("__asin")) & F.col("day").eqNullSafe(F.col("__day"))
    return reviews.join(before, same).select("_id", "asin", "note_before", "reviews_before")


# ---------------------------------------------------------------- trust

def _reviewer_trust(judged: DataFrame) -> DataFrame:
    """Each reviewer's trust, from (reviewerID, rating, score): high where they agree with
    others. ``DOUBT`` keeps reviewers of few products near 1."""
    apart = F.sum((F.col("rating") - F.col("score")) ** 2)
    return judged.groupBy(F.col("reviewerID").alias("__reviewer")).agg(
        ((F.count(F.lit(1)) + DOUBT) / (apart + DOUBT)).alias("trust"))


def settle_scores(ratings: DataFrame, root: str) -> DataFrame:
    """(asin, score) with scores weighted by trust, once neither changes.

    ``ratings`` has one (reviewerID, asin, rating) for each pair, and only these columns are
    shuffled. Every round joins the ratings with the scores of the last one, which are written
    out, and so does not grow with rounds.
    """
    scores = tables.write_table(ratings.groupBy("asin").agg(F.avg("rating").alias("score")), root, "scores")
    moved = 1.0
    while moved > SETTLED:
        trust = _reviewer_trust(ratings.join(scores, "asin"))
        # Null-safe equality shuffles both sides anew, which lets Spark split a busy reviewer.
        weighted = ratings.join(trust, F.col("reviewerID").eqNullSafe(F.col("__reviewer")))
        before = scores.withColumnRenamed("score", "before")
        scores = tables.write_table(weighted.groupBy("asin").agg(
            (F.sum(F.col("rating") * F.col("trust")) / F.sum("trust")).alias("score")), root, "scores")
        moved = scores.join(before, "asin").agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0
    return scores


def trusted_ratings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Each product's rating with reviewers weighted by how well they agree with others,
    beside the plain mean. The trust of every reviewer is kept as table ``reviewer_trust``.

    Reviewers and products are numbered first, since every round shuffles all ratings and
    numbers take far less room than the keys.
    """
    root = inputs.output_root(spark, "trusted_ratings", out_root)
    rated = inputs.reviews(spark, data_dir).select("reviewerID", "asin", _finite().alias("rating")).dropna()
    pairs = rated.groupBy("reviewerID", "asin").agg(F.avg("rating").alias("rating"))
    products, reviewers = (tables.write_table(dense_ids(rated, key, "number"), root, name)
                           for key, name in (("asin", "rated_products"), ("reviewerID", "reviewers")))
    ratings = tables.write_table(
        pairs.join(products.withColumnRenamed("number", "product"), "asin").join(reviewers, "reviewerID").select(
            F.col("number").alias("reviewerID"), F.col("product").alias("asin"), "rating"), root, "ratings")
    scores = settle_scores(ratings, root)
    trust = _reviewer_trust(ratings.join(scores, "asin"))
    tables.write_table(reviewers.join(trust, F.col("number") == F.col("__reviewer")).select("reviewerID", "trust"),
                       root, "reviewer_trust")
    plain = ratings.groupBy(F.col("asin").alias("number")).agg(
        F.avg("rating").alias("plain_note"), F.count(F.lit(1)).alias("reviewers"))
    return products.join(plain, "number").join(scores.withColumnRenamed("asin", "number"), "number").select(
        "asin", F.col("score").alias("trusted_note"), "plain_note", "reviewers")


# ---------------------------------------------------------------- steady periods

def steady_periods(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, penalty: float) -> tuple[int, ...]:
    """First places of the successive periods with the smallest total of squared differences
    from each period's mean, plus ``penalty`` for every period.

    The arguments have a place for each day: its ratings' number, sum and sum of squares. The
    best division up to a day extends the best one up to some earlier day. Of equal totals,
    fewer periods win, then earlier starts.
    """
    n, s, q = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, sums, squares))
    best, starts = np.zeros(len(n)), [()]
    for end in range(1, len(n)):
        inside = q[end] - q[:end] - (s[end] - s[:end]) ** 2 / (n[end] - n[:end])
        totals = best[:end] + np.maximum(inside, 0) + penalty
        equal = np.flatnonzero(totals < totals.min() + TIE)
        last = min(equal, key=lambda i: (len(starts[i]), (*starts[i], i)))
        best[end] = totals[last]
        starts.append((*starts[last], int(last)))
    return starts[-1]


def _periods(penalty: float):
    @F.arrow_udf(PERIODS)
    def periods(products: pa.Array) -> pa.Array:
        out = []
        for days in products:
            flat = days.values.flatten()
            day, counts, sums, squares = (x.to_numpy(zero_copy_only=False) for x in flat)
            starts = steady_periods(counts, sums, squares, penalty)
            out.append([{"started": day[a], "ended": day[b - 1], "total": sums[a:b].sum(), "ratings": counts[a:b].sum()}
                        for a, b in zip(starts, [*starts[1:], len(day)])])
        return pa.array(out, pa.list_(pa.struct([("started", pa.int64()), ("ended", pa.int64()),
                                                 ("total", pa.float64()), ("ratings", pa.int64())])))
    return periods


def rating_shifts(spark: SparkSession, data_dir: str, penalty: float = 10.0) -> DataFrame:
    """Each product's history cut into periods of steady rating, with the change from one to
    the next. A larger ``penalty`` gives fewer periods.

    Ratings are added up by day first, so a product has at most one row for each day of the
    calendar when its history is divided.
    """
    rated = inputs.reviews(spark, data_dir).select("asin", _day().alias("day"), _finite().alias("rating")).dropna()
    days = rated.groupBy("asin", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") ** 2).alias("squares"))
    products = days.groupBy("asin").agg(
        F.array_sort(F.collect_list(F.struct("day", "n", "total", "squares"))).alias("days"))
    cut = products.select("asin", F.posexplode(_periods(penalty)("days")).alias("at", "period"))
    mean = F.col("period.total") / F.col("period.ratings")
    before = F.lag(mean).over(Window.partitionBy("asin").orderBy("at"))
    return cut.select(
        "asin", (F.col("at") + 1).alias("period"), *[
            F.date_from_unix_date(F.col(f"period.{c}").cast("int")).alias(c) for c in ("started", "ended")],
        mean.alias("avg_note"), F.col("period.ratings").alias("ratings"), (mean - before).alias("change"))
