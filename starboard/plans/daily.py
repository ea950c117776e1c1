"""Trailing-window rankings and the product leaderboard.

A run date ``as_of`` looks at reviews strictly after its cutoff: UTC midnight
six calendar months earlier, the day clamped to the month's length. For one run
date the cutoff is a literal, so the window test reaches the Parquet scan as a
pushed filter, one ``groupBy`` summarises the window and the best 15 are taken
with ``TakeOrderedAndProject`` (each task keeps only its own best 15).

Many run dates at once (a backfill, a replay of the leaderboard) never rescan
the reviews per date. Reviews are summed once per (product, review day); the
days are then folded into buckets between consecutive distinct cutoffs, so a
run date's window is a suffix of its product's buckets. Running sums over at
most one row per bucket give each product's figures as constant segments of run
dates; segments are cut into canonical dyadic blocks, the top 15 of every block
is kept (limited inside each task before the shuffle), and a date's top 15 comes
from the at most 15 x log(dates) candidates of the blocks that contain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.functions.dates import (
    DEFAULT_AS_OF, DEFAULT_MONTHS, as_date, cutoff_epoch_value, months_back, utc_date,
)
from starboard.operators import stats
from starboard.operators.sizing import broadcast_if_bounded
from starboard.operators.projection import require_not_null
from starboard.operators.ranking import DEFAULT_K, best_first, rank_winners, top_k, worst_first
from starboard.operators.upsert import changes, latest_per_key, upsert
from starboard.plans import inputs
from starboard.schemas import (
    BOARD_FIELDS, BOARD_SCHEMA, DATED_TOP_SCHEMA, STAT_FIELDS, TOP_FIELDS, TOP_SCHEMA,
)
from starboard.sources import files, tables
from starboard.sources.collection import trailing_window_filter

#: Job id of the daily leaderboard runs in the run calendar.
DAILY_DAG = "daily_update_dag"
#: Name of the leaderboard table.
BOARD_TABLE = "leaderboard"
#: Columns of a published daily result.
TOP_COLUMNS = TOP_FIELDS


# ---------------------------------------------------------------- one run date

def window_summary(reviews: DataFrame, as_of=DEFAULT_AS_OF, months: int = DEFAULT_MONTHS
                   ) -> DataFrame:
    """Per product, statistics over the run date's window only.

    A window row with a null asin fails the job.
    """
    window = reviews.where(trailing_window_filter(as_of, months))
    checked = require_not_null(window.select("asin", "overall", "unixReviewTime"), ["asin"],
                               "trailing window")
    return stats.product_summary(checked)


def winners(reviews: DataFrame, as_of=DEFAULT_AS_OF, k: int = DEFAULT_K,
            months: int = DEFAULT_MONTHS) -> DataFrame:
    """The k best products of the window: position, game_id, asin and statistics.

    game_id numbers the winners by key; position orders them worst first.
    """
    best = top_k(window_summary(reviews, as_of, months), k)
    return rank_winners(best).select("position", "game_id", "asin", *STAT_FIELDS)


def board_batch(frame: DataFrame, as_of) -> DataFrame:
    """Leaderboard rows from per-product figures, stamped with the run date."""
    return frame.select("asin", *STAT_FIELDS, as_date(as_of).alias("as_of"))


def current_board(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The leaderboard table under ``root``, or the published board if there is none yet."""
    if tables.table_exists(spark, root, BOARD_TABLE):
        return tables.read_table(spark, root, BOARD_TABLE, BOARD_SCHEMA)
    return inputs.board(spark, data_dir)


def upsert_board(spark: SparkSession, data_dir: str, root: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the leaderboard. It is written out first: the key check, the
    board's unmatched rows and the new rows all need it."""
    batch = tables.write_table(batch, root, f"{BOARD_TABLE}_batch")
    merged = upsert(current_board(spark, data_dir, root), batch, "asin")
    return tables.write_table(merged.select(*BOARD_FIELDS), root, BOARD_TABLE)


# ---------------------------------------------------------------- one-date jobs

def filter_trailing_window(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
                           ) -> DataFrame:
    """The reviews strictly after the run date's cutoff, all fields unchanged."""
    return inputs.reviews(spark, data_dir).where(trailing_window_filter(as_of))


def trailing_window_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
                            ) -> DataFrame:
    """Window statistics of every product reviewed after the run date's cutoff.

    As in every product summary, reviews without an asin belong to no product.
    """
    return stats.product_summary(inputs.reviews(spark, data_dir).where(trailing_window_filter(as_of)))


def publish_top(result: DataFrame, root: str, pipeline: str, as_of) -> str:
    """Publish a top-15 result as one header CSV under its snapshot key."""
    return files.publish_snapshot(result.select(*TOP_COLUMNS), root, pipeline, as_of,
                                  cutoff_epoch_value(as_of), small=True)


def daily_top15(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                out_root: str | None = None, reviews: DataFrame | None = None) -> DataFrame:
    """The run date's 15 best products, worst first, published as a CSV snapshot.

    ``reviews`` is the collection read from elsewhere (``read_reviews`` takes any format);
    without it that of ``data_dir`` is ranked. Returns the snapshot as published.
    """
    root = inputs.output_root(spark, "daily_top15", out_root)
    reviews = inputs.reviews(spark, data_dir) if reviews is None else reviews
    rel = publish_top(winners(reviews, as_of), root,
                      "daily_update", as_of)
    return files.read_snapshot(spark, root, rel, TOP_SCHEMA).select(
        *TOP_COLUMNS)


def sort_asc(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The run date's winners with their keys, re-sorted worst first."""
    return winners(inputs.reviews(spark, data_dir), as_of).orderBy(*worst_first())


def publish_snapshot(spark: SparkSession, data_dir: str, pipeline: str = "daily_update",
                     as_of=DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Store the run date's top 15 under ``<pipeline>/<as_of>/<cutoff>.0.csv``; a
    rerun replaces only that key. Returns the snapshot read back with its path."""
    root = inputs.output_root(spark, "publish_snapshot", out_root)
    rel = publish_top(winners(inputs.reviews(spark, data_dir), as_of), root, pipeline, as_of)
    return files.read_snapshot(spark, root, rel, TOP_SCHEMA).select(
        "path", *TOP_COLUMNS)


def upsert_by_key(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                  out_root: str | None = None) -> DataFrame:
    """Upsert every product's window figures into the leaderboard keyed on asin."""
    root = inputs.output_root(spark, "upsert_by_key", out_root)
    return upsert_board(spark, data_dir, root,
                        board_batch(window_summary(inputs.reviews(spark, data_dir), as_of), as_of))


def daily_upsert_board(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       out_root: str | None = None) -> DataFrame:
    """Compute the run date's top 15 and upsert the winners into the leaderboard.

    The board is keyed on asin, never on the per-run game_id.
    """
    root = inputs.output_root(spark, "daily_upsert_board", out_root)
    return upsert_board(spark, data_dir, root,
                        board_batch(winners(inputs.reviews(spark, data_dir), as_of), as_of))


def board_changes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each of the run date's winners: insert, update or same on the board."""
    won = winners(inputs.reviews(spark, data_dir), as_of).select("asin", *STAT_FIELDS)
    board = inputs.board(spark, data_dir)
    classified = changes(board, won, "asin", STAT_FIELDS)
    return classified.select("asin", "change", F.col("__old_avg_note").alias("old_avg_note"),
                             F.col("avg_note").alias("new_avg_note"))


# ---------------------------------------------------------------- many run dates

def daily_run_dates(runs: DataFrame, dag_id: str = DAILY_DAG) -> DataFrame:
    """Distinct UTC run dates of one job, whatever their state or run type."""
    return (runs.where(F.col("dag_id") == dag_id)
            .select(utc_date("logical_date").alias("as_of")).distinct())


def top_k_of_segments(segments: DataFrame, buckets: DataFrame, most: int, k: int = DEFAULT_K
                      ) -> DataFrame:
    """The k best products of every bucket, from segments of buckets with unchanged figures.

    ``segments`` has asin, the first and last 0-based bucket (``__lo``, ``__hi``) and the
    figures, ``avg_note`` among them; a product's segments do not overlap. ``buckets`` lists
    the 1-based ``bucket`` numbers, of which there are at most ``most``. Adds ``__rank``.
    """
    figures = [c for c in segments.columns if c not in ("asin", "__lo", "__hi")]
    # Every segment is cut into its canonical dyadic blocks (at most two per level,
    # as in a segment tree), the top k of each block is kept, and a date's top k is
    # taken among the blocks that contain it: each segment covering a date lies in
    # exactly one of them. This costs segments x log(dates) rows instead of
    # products x dates.
    levels = max(most, 1).bit_length()
    blocks = segments.select(
        "*", F.explode(F.array(*[
            F.struct(F.lit(level).alias("level"), edge.alias("block"), F.lit(side).alias("side"))
            for level in range(levels + 1)
            for side, edge in (
                (0, F.shiftright(F.col("__lo") + (1 << level) - 1, level)),
                (1, F.shiftright(F.col("__hi") + 1, level) - 1))])).alias("__b"))
    flat = blocks.select("asin", "__lo", "__hi", *figures, "__b.level", "__b.block", "__b.side")
    # Block b of level l spans [b << l, ((b + 1) << l) - 1]; it is canonical when it
    # lies inside the segment and its parent does not.
    inside = F.expr("shiftleft(block, level) >= __lo AND shiftleft(block + 1, level) - 1 <= __hi")
    parent_inside = F.expr("shiftleft(shiftright(block, 1), level + 1) >= __lo AND "
                           "shiftleft(shiftright(block, 1) + 1, level + 1) - 1 <= __hi")
    left_block = F.expr("shiftright(__lo + shiftleft(1, level) - 1, level)")
    canonical = (flat.where(inside & ~parent_inside
                            & ((F.col("side") == 0) | (F.col("block") != left_block)))
                 .select("asin", "level", "block", *figures))
    block_rank = F.row_number().over(
        Window.partitionBy("level", "block").orderBy(*best_first()))
    block_best = canonical.withColumn("__rank", block_rank).where(
        F.col("__rank") <= k).drop("__rank")
    # The blocks that contain each date: one per level.
    date_blocks = buckets.select(
        "bucket", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")).withColumn(
        "block", F.expr("shiftright(bucket - 1, level)"))
    candidates = block_best.join(
        broadcast_if_bounded(date_blocks, most * (levels + 1)), ["level", "block"])
    ranked = candidates.withColumn(
        "__rank", F.row_number().over(Window.partitionBy("bucket").orderBy(*best_first())))
    return ranked.where(F.col("__rank") <= k)


def top_k_for_dates(partials: DataFrame, dates: DataFrame, k: int = DEFAULT_K,
                    months: int = DEFAULT_MONTHS) -> DataFrame:
    """The top k of every run date in ``dates`` from per-(asin, review_day) partials.

    ``dates`` has one row per run date (``as_of``); it is bounded by the calendar,
    not by the data. Returns as_of, position, game_id, asin and the statistics. As for a
    single run date, a null asin inside a window fails the job.
    """
    spark = partials.sparkSession
    cuts = dates.select("as_of", months_back(F.col("as_of"), months).alias("cutoff_date"))
    # Buckets between consecutive distinct cutoffs: bucket j holds review days in
    # [cut_j, cut_{j+1}); a date with cutoff cut_j sees buckets j and after.
    # One row per distinct cutoff date, so the numbering window is bounded.
    order = Window.orderBy("cutoff_date")
    bounds = (cuts.select("cutoff_date").distinct()
              .select("cutoff_date",
                      F.row_number().over(order).alias("bucket"),
                      F.lead("cutoff_date").over(order).alias("next_cut")))
    # Two dates back to the driver: the first and last cutoff.
    span = bounds.agg(F.min("cutoff_date").alias("first"), F.max("cutoff_date").alias("last")
                      ).first()
    if span is None or span["last"] is None:
        return spark.createDataFrame([], DATED_TOP_SCHEMA)
    # Bounded by the days between the first and last cutoff, and by the number of
    # run dates: functions of the run calendar, not of the reviews.
    span_days = (span["last"] - span["first"]).days + 1
    calendar = bounds.select(
        F.explode(F.sequence(F.col("cutoff_date"),
                             F.coalesce(F.date_sub("next_cut", 1), F.col("cutoff_date"))))
        .alias("__day"), "bucket")
    # Review days on or after the last cutoff all fall into the last bucket.
    day = F.least(F.col("review_day"), F.lit(span["last"]))
    seen = partials.where(F.col("review_day") >= F.lit(span["first"]))
    bucketed = (require_not_null(seen, ["asin"], "trailing window")
                .withColumn("__day", day)
                .join(broadcast_if_bounded(calendar, span_days), "__day")
                .groupBy("asin", "bucket")
                .agg(F.sum("rating_sum").alias("rating_sum"), F.sum("rated").alias("rated"),
                     F.sum("reviews").alias("reviews"), F.min("min_time").alias("min_time"),
                     F.max("max_time").alias("max_time")))
    # Suffix sums per product over at most one row per bucket.
    suffix = Window.partitionBy("asin").orderBy(F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_bucket = bucketed.select(
        "asin", "bucket",
        F.lag("bucket").over(Window.partitionBy("asin").orderBy("bucket")).alias("prev"),
        F.sum("rating_sum").over(suffix).alias("rating_sum"),
        F.sum("rated").over(suffix).alias("rated"),
        F.sum("reviews").over(suffix).alias("user_number"),
        F.min("min_time").over(suffix).alias("oldest_note"),
        F.max("max_time").over(suffix).alias("latest_note"))
    # A product's figures at bucket j hold for the run dates of buckets prev+1..j:
    # one segment [lo, hi] of 0-based bucket indexes per row.
    segments = per_bucket.select(
        "asin",
        F.coalesce(F.col("prev"), F.lit(0)).alias("__lo"),
        (F.col("bucket") - 1).alias("__hi"),
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_note"),
        F.col("user_number").cast("long"), "oldest_note", "latest_note")
    best = top_k_of_segments(segments, bounds.select("bucket"), span_days, k).drop("__rank")
    numbered = best.withColumn(
        "game_id", F.dense_rank().over(Window.partitionBy("bucket").orderBy("asin")).cast("long"))
    positioned = numbered.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("bucket").orderBy(*worst_first())).cast("int"))
    dated = cuts.join(broadcast_if_bounded(bounds.select("cutoff_date", "bucket"), span_days),
                      "cutoff_date")
    # Month-end clamping maps at most four run dates to one cutoff.
    return positioned.join(broadcast_if_bounded(dated.select("as_of", "bucket"), 4 * span_days),
                           "bucket").select(
        "as_of", "position", "game_id", "asin", *STAT_FIELDS)


def backfill_top15_by_run(spark: SparkSession, data_dir: str, k: int = DEFAULT_K
                          ) -> DataFrame:
    """The daily top 15 of every daily run date of the run calendar, as one table."""
    partials = stats.daily_partials(inputs.reviews(spark, data_dir), keep_null_key=True)
    dates = daily_run_dates(inputs.dag_runs(spark, data_dir))
    return top_k_for_dates(partials, dates, k)


def replay_board(board: DataFrame, dated_winners: DataFrame) -> DataFrame:
    """The board after upserting each date's winners in ascending date order.

    Folding upserts in date order leaves every product that ever won with its
    figures from the latest date it won and every other row untouched, which is
    one keyed ``max_by`` and one upsert.
    """
    latest = latest_per_key(dated_winners.select("asin", *STAT_FIELDS, "as_of"), "asin",
                            [F.col("as_of")])
    return upsert(board, latest.select(*BOARD_FIELDS), "asin")


def classify_history(board: DataFrame, dated_winners: DataFrame) -> DataFrame:
    """Each date's winners classified against the board just before that date's
    upsert: insert, update or same, with the previous and the new mean rating.

    That board holds a winner's figures from its latest earlier win, or else its
    published row. A product wins at most once per run date, so the window over
    one product's wins is bounded by the run calendar, however hot the product.
    """
    earlier = Window.partitionBy("asin").orderBy("as_of")
    prior = dated_winners.select(
        "as_of", "asin", *STAT_FIELDS,
        F.lag("as_of").over(earlier).alias("__prev_as_of"),
        *[F.lag(c).over(earlier).alias(f"__prev_{c}") for c in STAT_FIELDS])
    published = board.select("asin", F.lit(True).alias("__published"),
                             *[F.col(c).alias(f"__pub_{c}") for c in STAT_FIELDS])
    joined = prior.join(published, "asin", "left")
    won_before = F.col("__prev_as_of").isNotNull()
    old = {c: F.when(won_before, F.col(f"__prev_{c}")).otherwise(F.col(f"__pub_{c}"))
           for c in STAT_FIELDS}
    differs = None
    for c in STAT_FIELDS:
        d = ~F.col(c).eqNullSafe(old[c])
        differs = d if differs is None else (differs | d)
    on_board = won_before | F.col("__published").isNotNull()
    change = (F.when(~on_board, F.lit("insert")).when(differs, F.lit("update"))
              .otherwise(F.lit("same")))
    return joined.select("as_of", "asin", change.alias("change"),
                         old["avg_note"].alias("old_avg_note"),
                         F.col("avg_note").alias("new_avg_note"))


def board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log of replaying every daily run date in order: per date, each
    winner's insert, update or same against the board as it stood before."""
    won = backfill_top15_by_run(spark, data_dir).select("as_of", "asin", *STAT_FIELDS)
    return classify_history(inputs.board(spark, data_dir), won)


def board_replay(spark: SparkSession, data_dir: str, out_root: str | None = None
                 ) -> DataFrame:
    """Replay the daily upserts of every daily run date onto the published board."""
    root = inputs.output_root(spark, "board_replay", out_root)
    won = backfill_top15_by_run(spark, data_dir)
    won = tables.write_table(won, root, "dated_winners")  # the upsert needs it three times
    merged = replay_board(current_board(spark, data_dir, root), won)
    return tables.write_table(merged.select(*BOARD_FIELDS), root, BOARD_TABLE)
