"""Per-product statistics.

The four statistics of a product are its mean rating (over ratings that are
neither null nor NaN), its review count (every row, unrated and repeated rows
included), and its oldest and latest review time. They are computed with one
``groupBy`` (partial aggregation before the shuffle, so a product holding a
large share of all rows costs no more than any other) and, where every review
row needs its product's figures, joined back on the key instead of evaluated as
a window over the product: a window would put all of a hot product's rows into
one task, while the join lets adaptive execution broadcast the summary when its
measured size allows and split skewed partitions when it does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.functions.dates import review_day
from starboard.functions.ratings import clean_rating, stars


def stat_aggregates(rating: str = "overall", time: str = "unixReviewTime") -> list[Column]:
    return [
        F.avg(clean_rating(rating)).alias("avg_note"),
        F.count(F.lit(1)).cast("long").alias("user_number"),
        F.min(time).cast("long").alias("oldest_note"),
        F.max(time).cast("long").alias("latest_note"),
    ]


def group_stats(reviews: DataFrame, key: str = "asin", keep_null_key: bool = False) -> DataFrame:
    """One row per key with avg_note, user_number, oldest_note, latest_note."""
    if not keep_null_key:
        reviews = reviews.where(F.col(key).isNotNull())
    return reviews.groupBy(key).agg(*stat_aggregates())


def product_summary(reviews: DataFrame) -> DataFrame:
    """Full-history statistics per non-null asin."""
    return group_stats(reviews, "asin").select("asin", "avg_note", "user_number",
                                               "oldest_note", "latest_note")


def attach_product_stats(reviews: DataFrame, columns: list[str], key: str = "asin") -> DataFrame:
    """Every review row with its product's statistics, as a window over the product would.

    Rows with a null key form one group of their own, as they would in a
    ``PARTITION BY`` window.
    """
    stats = group_stats(reviews, key, keep_null_key=True).select(
        F.col(key).alias("__key"), *columns)
    joined = reviews.join(stats, reviews[key].eqNullSafe(stats["__key"]), "left")
    return joined.drop("__key")


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Per product: rows, distinct non-null reviewers, and rows without a reviewer.

    Two aggregation levels, each combined map-side: (asin, reviewer) first, then
    asin, so no task sees more than one product's distinct reviewers.
    """
    pairs = (reviews.where(F.col("asin").isNotNull())
             .groupBy("asin", "reviewerID").agg(F.count(F.lit(1)).alias("n")))
    return pairs.groupBy("asin").agg(
        F.sum("n").cast("long").alias("reviews"),
        F.count("reviewerID").cast("long").alias("reviewers"),
        F.sum(F.when(F.col("reviewerID").isNull(), F.col("n")).otherwise(0)).cast("long")
        .alias("unnamed"),
    )


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per (asin, stars) the number of reviews; stars null for a missing rating."""
    return (reviews.where(F.col("asin").isNotNull())
            .groupBy("asin", stars("overall").alias("stars"))
            .agg(F.count(F.lit(1)).cast("long").alias("reviews")))


def daily_partials(reviews: DataFrame, keep_null_key: bool = False) -> DataFrame:
    """Per (asin, review_day) partial statistics from which any trailing window recombines.

    ``review_day`` is the UTC date of ``unixReviewTime - 1``; rows with
    ``review_day >= date(c)`` are exactly the rows with ``unixReviewTime > c``
    for a cutoff ``c`` at UTC midnight. ``keep_null_key`` keeps the reviews without an asin,
    for rankings that must fail on them.
    """
    rating = clean_rating("overall")
    if not keep_null_key:
        reviews = reviews.where(F.col("asin").isNotNull())
    return (reviews.where(F.col("unixReviewTime").isNotNull())
            .groupBy("asin", review_day("unixReviewTime").alias("review_day"))
            .agg(F.sum(rating).alias("rating_sum"),
                 F.count(rating).cast("long").alias("rated"),
                 F.count(F.lit(1)).cast("long").alias("reviews"),
                 F.min("unixReviewTime").cast("long").alias("min_time"),
                 F.max("unixReviewTime").cast("long").alias("max_time")))


def merge_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Add up partial statistics over ``keys`` (still partials)."""
    return partials.groupBy(*keys).agg(
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rated").cast("long").alias("rated"),
        F.sum("reviews").cast("long").alias("reviews"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"))


def partials_to_stats(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Recombine partials into avg_note, user_number, oldest_note, latest_note per ``keys``."""
    merged = merge_partials(partials, keys)
    return merged.select(
        *keys,
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_note"),
        F.col("reviews").alias("user_number"),
        F.col("min_time").alias("oldest_note"),
        F.col("max_time").alias("latest_note"))
