"""How long each product stayed in the daily top 15.

A run date sees the reviews inserted before it whose time is after its cutoff: for one
review, an unbroken range of run dates. A product's rating sum and counts therefore change
only where such a range begins or ends. Running sums over these changes, at most two for
each run date, give segments of run dates with an unchanged mean, which are ranked like
those of the backfill. Nothing is paired up per review and run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.functions.dates import epoch_day, review_day
from starboard.functions.docs import insertion_seconds
from starboard.functions.ratings import clean_rating
from starboard.operators.projection import require_not_null
from starboard.operators.ranking import DEFAULT_K
from starboard.operators.sizing import broadcast_if_bounded
from starboard.plans import inputs
from starboard.plans.daily import daily_run_dates, top_k_of_segments
from starboard.plans.staged import lookup_counts, run_day_counts

#: Largest rating that is added up.
LARGEST = 1e9
STAYS = "asin string, entered date, last_seen date, left_on date, run_dates bigint, best_rank int"


def seen_segments(reviews: DataFrame, calendar: DataFrame, first, last) -> DataFrame:
    """Per product, the ranges of 0-based run dates over which its seen reviews stay the same.

    A seen review without an asin fails the job; an ``_id`` that tells no insertion time is
    never seen.
    """
    rows = reviews.select(
        "asin", clean_rating("overall").alias("rating"),
        epoch_day(insertion_seconds("_id")).alias("inserted"),
        review_day("unixReviewTime").alias("day")).where("inserted IS NOT NULL AND day IS NOT NULL")
    rows = lookup_counts(rows, calendar, "inserted", "a_", first, last)
    rows = lookup_counts(rows, calendar, "day", "b_", first, last)
    seen = require_not_null(rows.where("a_runs_le < b_cut_le"), ["asin"], "leaderboard stays")
    edges = seen.select("asin", "rating", F.explode(F.array(
        F.struct(F.col("a_runs_le").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("b_cut_le").alias("at"), F.lit(-1).alias("sign")))).alias("edge"))
    # Ratings leave the sums again, so these must be exact: decimals, and infinite ratings
    # (any beyond LARGEST) counted by themselves.
    rating, sign = F.col("rating"), F.col("edge.sign")
    exact = F.when(F.abs("rating") <= LARGEST, rating).otherwise(0).cast("decimal(20,10)")
    changes = edges.groupBy("asin", F.col("edge.at").alias("__lo")).agg(
        F.sum(F.coalesce(exact, F.lit(0)) * sign).alias("total"),
        F.sum(F.when(rating > LARGEST, sign).otherwise(0)).alias("up"),
        F.sum(F.when(rating < -LARGEST, sign).otherwise(0)).alias("down"),
        F.sum(F.when(F.col("rating").isNotNull(), F.col("edge.sign")).otherwise(0)).alias("rated"),
        F.sum("edge.sign").alias("reviews"))
    order = Window.partitionBy("asin").orderBy("__lo")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = changes.select("asin", "__lo", (F.lead("__lo").over(order) - 1).alias("__hi"),
                          *[F.sum(c).over(upto).alias(c) for c in ("total", "up", "down", "rated", "reviews")])
    infinite = F.lit(float("inf"))
    mean = (F.when(F.col("rated") == 0, None).when((F.col("up") > 0) & (F.col("down") > 0), F.lit(float("nan")))
            .when(F.col("up") > 0, infinite).when(F.col("down") > 0, -infinite)
            .otherwise((F.col("total").cast("decimal(28,10)") / F.col("rated")).cast("double")))
    return sums.where("reviews > 0").select("asin", "__lo", "__hi", mean.alias("avg_note"))


def leaderboard_stays(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """One row for each unbroken series of run dates that a product spent in the top ``k``:
    when it entered, when it was last seen and gone, and the best place it reached."""
    runs = daily_run_dates(inputs.dag_runs(spark, data_dir))
    calendar = run_day_counts(runs)
    span = calendar.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame([], STAYS)
    most = (span["last"] - span["first"]).days + 1
    # One row per run date.
    order = Window.orderBy("as_of")
    dates = runs.select("as_of", F.row_number().over(order).alias("bucket"),
                        F.lead("as_of").over(order).alias("next"))
    segments = seen_segments(inputs.reviews(spark, data_dir), calendar, span["first"], span["last"])
    board = top_k_of_segments(segments, dates.select("bucket"), most, k)
    series = F.col("bucket") - F.row_number().over(Window.partitionBy("asin").orderBy("bucket"))
    dated = board.join(broadcast_if_bounded(dates, most), "bucket").withColumn("series", series)
    return dated.groupBy("asin", "series").agg(
        F.min("as_of").alias("entered"), F.max("as_of").alias("last_seen"),
        F.max_by("next", "as_of").alias("left_on"), F.count(F.lit(1)).alias("run_dates"),
        F.min("__rank").cast("int").alias("best_rank")).drop("series")
