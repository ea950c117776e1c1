"""Keyed upserts and latest-delivery merges.

An upsert replaces matched rows whole and inserts new keys:
``target LEFT ANTI JOIN batch UNION batch``. Both sides are hash-partitioned on
the key by the join; when the batch is small adaptive execution turns the anti
join into a broadcast after measuring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_unique_keys(batch: DataFrame, key: str) -> DataFrame:
    """``batch`` unchanged, failing the job on a null or repeated key.

    The check runs as a filter over a keyed count, combined map-side, and is
    joined back semi-wise so it is evaluated with the data it guards.
    """
    bad = (batch.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
           .where(F.when(F.col(key).isNull(), F.raise_error(F.lit(f"batch has a null {key}")))
                  .when(F.col("__n") > 1,
                        F.raise_error(F.concat(F.lit(f"batch repeats {key} "), F.col(key))))
                  .isNull()))
    guard = bad.select(F.col(key).alias("__key"))
    # Null-safe equality: an ordinary equi-join would let the optimizer filter
    # null keys out below the check, and the null key would never raise.
    return batch.join(guard, batch[key].eqNullSafe(guard["__key"]), "left_semi")


def upsert(target: DataFrame, batch: DataFrame, key: str, check: bool = True) -> DataFrame:
    """Rows of ``target`` whose key is not in ``batch``, plus every ``batch`` row.

    Matched rows are replaced whole (nulls included); ``batch`` must have one
    row per non-null key, which is checked unless ``check`` is False (for a
    batch that is keyed by construction, such as the output of a ``groupBy``).
    """
    checked = (check_unique_keys(batch, key) if check else batch).select(*target.columns)
    kept = target.join(checked.select(key), key, "left_anti")
    return kept.unionByName(checked)


def latest_per_key(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (all columns kept).

    Spark limits each key to one row inside every task before the shuffle, so a key with
    many rows costs no more than any other.
    """
    newest = Window.partitionBy(key).orderBy(*[c.desc() for c in order])
    ranked = rows.withColumn("__nth", F.row_number().over(newest))
    return ranked.where("__nth = 1").select(key, *[c for c in rows.columns if c != key])


def changes(target: DataFrame, batch: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Classify batch rows as insert, update or same against the target.

    ``update`` when any compared column differs, null equal to null.
    """
    t = target.select(key, *[F.col(c).alias(f"__old_{c}") for c in compare])
    differs = None
    for c in compare:
        d = ~F.col(c).eqNullSafe(F.col(f"__old_{c}"))
        differs = d if differs is None else (differs | d)
    in_target = F.col("__present").isNotNull()
    joined = batch.join(t.withColumn("__present", F.lit(True)), key, "left")
    return joined.withColumn(
        "change",
        F.when(~in_target, F.lit("insert")).when(differs, F.lit("update")).otherwise(F.lit("same")))
