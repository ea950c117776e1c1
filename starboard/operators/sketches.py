"""Approximate per-product figures.

Distinct reviewers use HyperLogLog sketches (``hll_sketch_agg``), which count small
sets exactly and grow with the product's reviewers up to a fixed size; medians use the
Greenwald-Khanna summary of ``percentile_approx``; both keep a bounded buffer
per product and merge partial buffers before the shuffle. The heavy-hitter
list counts products exactly with a map-side combined aggregation, which is as
cheap as a sketch here and has no error at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.ratings import clean_rating

#: Binary logarithm of the buckets of a distinct-count sketch (about 1.6% error).
DISTINCT_LOG_BUCKETS = 12
#: Accuracy of the quantile summary: rank error at most n / accuracy.
MEDIAN_ACCURACY = 1000


def approx_distinct_reviewers(reviews: DataFrame, log_buckets: int = DISTINCT_LOG_BUCKETS) -> DataFrame:
    return (reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("reviewerID", log_buckets)),
                   F.lit(0)).cast("long").alias("est_reviewers")))


def approx_rating_median(reviews: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    rating = clean_rating("overall")
    rated = reviews.where(F.col("asin").isNotNull()).select("asin", rating.alias("r")).where(
        F.col("r").isNotNull())
    return rated.groupBy("asin").agg(
        F.count(F.lit(1)).cast("long").alias("rated"),
        F.percentile_approx("r", 0.5, accuracy).alias("median_rating"))


def top_products_by_count(reviews: DataFrame, share: float = 0.0075) -> DataFrame:
    """Products holding at least ``share`` of all rows, with their row counts.

    The default share sits between the 0.5% that must never be reported and the
    1% that must always be.
    """
    total = reviews.count()  # one number back to the driver
    counts = (reviews.where(F.col("asin").isNotNull())
              .groupBy("asin").agg(F.count(F.lit(1)).alias("n")))
    return (counts.where(F.col("n") >= F.lit(total * share))
            .select("asin", F.col("n").cast("long").alias("est_reviews")))
