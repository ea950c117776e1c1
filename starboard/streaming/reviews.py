"""Review-stream jobs: a running product summary and the trailing-window leaderboard.

Neither job keeps state inside the stream. Each micro-batch is reduced to
partial sums (rating sum, rating count, row count, min and max time) which add
up exactly whatever the split into batches or the arrival order, and which are
stored replay-safe (see ``starboard.streaming.common``). Minimum and maximum
cannot be undone as old reviews leave a trailing window, so the leaderboard
keeps partials per (product, review day) and recombines the days of the
requested run date's window on demand; missed run dates are never replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.functions.dates import DEFAULT_AS_OF, DEFAULT_MONTHS, months_back
from starboard.functions.ratings import clean_rating
from starboard.operators import stats
from starboard.operators.projection import require_not_null
from starboard.operators.ranking import DEFAULT_K, rank_winners, top_k
from starboard.plans import inputs
from starboard.schemas import REVIEW_SCHEMA, STAT_FIELDS, TOP_FIELDS
from starboard.sources import tables
from starboard.sources.collection import table_file
from starboard.streaming.common import file_stream, read_batches, run_until_drained, write_batch

#: Number of batches after which the partial sums so far are added up.
FOLD_EVERY = 16

#: Partial sums per product, as the running summary table stores them.
SUMMARY_PARTIALS_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("rating_sum", T.DoubleType()),
    T.StructField("rated", T.LongType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("min_time", T.LongType()),
    T.StructField("max_time", T.LongType()),
])

#: Partial sums per product and review day.
DAY_PARTIALS_SCHEMA = T.StructType(
    SUMMARY_PARTIALS_SCHEMA.fields[:1] + [T.StructField("review_day", T.DateType())]
    + SUMMARY_PARTIALS_SCHEMA.fields[1:])


def product_partials(reviews: DataFrame) -> DataFrame:
    """Per non-null asin: rating sum and count, rows, min and max time."""
    rating = clean_rating("overall")
    return (reviews.where(F.col("asin").isNotNull()).groupBy("asin")
            .agg(F.sum(rating).alias("rating_sum"),
                 F.count(rating).cast("long").alias("rated"),
                 F.count(F.lit(1)).cast("long").alias("reviews"),
                 F.min("unixReviewTime").cast("long").alias("min_time"),
                 F.max("unixReviewTime").cast("long").alias("max_time")))


def add_batch(partials: DataFrame, root: str, name: str, keys: list[str], batch_id: int,
              fold_every: int = FOLD_EVERY) -> None:
    """Add one micro-batch's partial sums to the table ``name``, once.

    A batch writes only its own sums. Every ``fold_every`` batches all sums so far are added
    up per ``keys`` into one version of the table, so that reading it opens few folders
    however long the stream has run.
    """
    spark = partials.sparkSession
    write_batch(partials, root, name, batch_id)
    if (batch_id + 1) % fold_every == 0:
        so_far = read_partials(spark, root, name, partials.schema)
        tables.write_table(stats.merge_partials(so_far, keys), root, name,
                           version=f"{batch_id:012d}")


def read_partials(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The partial sums of all batches: those added up, and those of the batches since."""
    folded = tables.current_version(spark, root, name)
    if folded is None:
        return read_batches(spark, root, name, schema)
    last = int(folded.rsplit("/", 1)[1].split("-")[1])
    return tables.read_table(spark, root, name, schema).unionByName(
        read_batches(spark, root, name, schema, after=last))


def run_product_summary(spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None, fold_every: int = FOLD_EVERY
                        ) -> DataFrame:
    """Keep the table ``summary_partials`` under ``root`` current from the review
    stream at ``source``; return the summary once the stream is drained."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batch(product_partials(batch), root, "summary_partials", ["asin"], batch_id, fold_every)

    stream = file_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger)
    run_until_drained(stream, handle, f"{root}/_checkpoints/product_summary")
    partials = read_partials(spark, root, "summary_partials", SUMMARY_PARTIALS_SCHEMA)
    return stats.partials_to_stats(partials, ["asin"])


def streaming_product_summary(spark: SparkSession, data_dir: str, out_root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running full-history statistics per product from the review stream."""
    root = inputs.output_root(spark, "streaming_product_summary", out_root)
    return run_product_summary(spark, table_file(data_dir, "game_reviews"), root,
                               max_files_per_trigger)


def day_partials(reviews: DataFrame) -> DataFrame:
    return stats.daily_partials(reviews, keep_null_key=True).select(*DAY_PARTIALS_SCHEMA.fieldNames())


def leaderboard_from_partials(partials: DataFrame, as_of, k: int = DEFAULT_K,
                              months: int = DEFAULT_MONTHS) -> DataFrame:
    """The run date's top k from per-(asin, review_day) partials.

    ``review_day >= cutoff date`` selects exactly the reviews after the cutoff. A null asin
    among them fails the job.
    """
    cutoff_day = months_back(as_of, months)
    window = partials.where(F.col("review_day") >= cutoff_day)
    window = require_not_null(window, ["asin"], "trailing window")
    summary = stats.partials_to_stats(window, ["asin"])
    return rank_winners(top_k(summary, k)).select(*TOP_FIELDS)


def run_leaderboard(spark: SparkSession, source: str, root: str, as_of=DEFAULT_AS_OF,
                    max_files_per_trigger: int | None = None, fold_every: int = FOLD_EVERY
                    ) -> DataFrame:
    """Add each batch's per-(asin, day) partials; return the run date's top 15."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batch(day_partials(batch), root, "day_partials", ["asin", "review_day"], batch_id,
                  fold_every)

    stream = file_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger)
    run_until_drained(stream, handle, f"{root}/_checkpoints/leaderboard")
    partials = read_partials(spark, root, "day_partials", DAY_PARTIALS_SCHEMA)
    return leaderboard_from_partials(partials, as_of)


def refresh_leaderboard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        out_root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the trailing six-month top 15 of ``as_of`` up to date from the review stream."""
    root = inputs.output_root(spark, "refresh_leaderboard", out_root)
    return run_leaderboard(spark, table_file(data_dir, "game_reviews"), root, as_of,
                           max_files_per_trigger)


__all__ = ["streaming_product_summary", "refresh_leaderboard", "run_product_summary",
           "run_leaderboard", "STAT_FIELDS"]
