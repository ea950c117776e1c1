"""Orders, positions, dense ids and top-k.

A global ``row_number`` / ``dense_rank`` window without ``partitionBy`` moves
every row to one task. Positions over a whole table are therefore numbered in
three distributed steps: range-partition by the order (balanced by sampled
bounds), number rows within each range partition, and add the sizes of all
earlier partitions. The ranged frame is checkpointed first, because range
bounds are sampled and a second evaluation could cut the ranges differently.
Only the per-partition size table (one row per partition) is broadcast.

Small ordered results (a top-k) are produced by ``orderBy(...).limit(k)``, which
Spark plans as ``TakeOrderedAndProject``: each task keeps its own best k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starboard.operators.sizing import broadcast_if_bounded
from starboard.session import shuffle_partitions

#: Default number of winners of a ranking.
DEFAULT_K = 15


def best_first(avg: str = "avg_note", key: str = "asin") -> list[Column]:
    """Best mean first, unrated last, ties by key in binary string order."""
    return [F.desc_nulls_last(avg), F.asc_nulls_last(key)]


def worst_first(avg: str = "avg_note", tie: str = "game_id") -> list[Column]:
    """Mean ascending with unrated after every number, ties by ``tie``."""
    return [F.asc_nulls_last(avg), F.asc_nulls_last(tie)]


def sequential_positions(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` over the whole frame, without a one-task window.

    ``order`` must be a total order of the rows (include a unique key) for the
    numbering to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(max(n, 1), *order).withColumn(
        "__pid", F.spark_partition_id())
    # Freeze the sampled range bounds: both uses below must see the same ranges.
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__size"))
    # One row per range partition: a bounded table, numbered on one task.
    offsets = sizes.select(
        "__pid",
        F.coalesce(F.sum("__size").over(
            Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("__offset"))
    local = ranged.withColumn(
        "__rn", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    # One row per range partition: bounded by the partition count chosen above.
    return (local.join(broadcast_if_bounded(offsets, max(n, 1)), "__pid")
            .withColumn(name, (F.col("__offset") + F.col("__rn")).cast("long"))
            .drop("__pid", "__offset", "__rn"))


def dense_ids(keys: DataFrame, key: str = "asin", name: str = "game_id") -> DataFrame:
    """Map each distinct non-null key to 1..N in ascending binary string order.

    ``keys`` may hold repeated keys and other columns; the result has one row
    per distinct key with ``key`` and ``name``.
    """
    distinct = keys.where(F.col(key).isNotNull()).select(key).distinct()
    return sequential_positions(distinct, [F.asc(key)], name).select(key, name)


def with_dense_ids(summary: DataFrame, key: str = "asin", name: str = "game_id") -> DataFrame:
    """Add dense ids to a frame that already has one row per key."""
    return sequential_positions(summary, [F.asc(key)], name)


def top_k(stats: DataFrame, k: int = DEFAULT_K, avg: str = "avg_note",
          key: str = "asin") -> DataFrame:
    """The first k rows by mean descending, unrated last, ties by key."""
    return stats.orderBy(*best_first(avg, key)).limit(k)


def rank_winners(winners: DataFrame, key: str = "asin") -> DataFrame:
    """Number a small set of winners: game_id by key, position by mean ascending.

    Runs on at most k rows, so the unpartitioned windows are bounded.
    """
    with_id = winners.withColumn(
        "game_id", F.dense_rank().over(Window.orderBy(F.asc(key))).cast("long"))
    return with_id.withColumn(
        "position", F.row_number().over(Window.orderBy(*worst_first())).cast("int"))


def positions_best_first(stats: DataFrame, key: str = "asin") -> DataFrame:
    """Every product with its position 1..N, best mean first, ties by key."""
    return sequential_positions(stats, best_first("avg_note", key), "position")
