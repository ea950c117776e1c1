"""Finding reviews that repeat field for field under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _groupable(df: DataFrame, name: str):
    """A grouping key for a column: maps become their entries sorted by key."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(F.col(name))).alias(name)
    return F.col(name)


def _suspects(reviews: DataFrame, id_col: str) -> DataFrame:
    """The rows whose hash over every field but ``id_col`` occurs more than once.

    Only hashes are grouped here; whole fields are compared among these rows alone.
    """
    digest = F.xxhash64(*[_groupable(reviews, c) for c in reviews.columns if c != id_col])
    repeated = reviews.select(digest.alias("__same")).groupBy("__same").count().where("count > 1")
    # Null-safe equality shuffles both sides anew, which lets Spark split a large group.
    same = F.col("__hash").eqNullSafe(F.col("__same"))
    return reviews.withColumn("__hash", digest).join(repeated, same, "left_semi").drop("__hash")


def duplicate_groups(reviews: DataFrame, id_col: str = "_id") -> DataFrame:
    """Groups of two or more rows equal in every field but ``id_col``.

    Null equals null and NaN equals NaN (Spark's grouping semantics), strings
    compare exactly, maps and lists as whole values. One row per group with
    first_id, asin, reviewerID, unixReviewTime, copies and the sorted ids.

    The ``ids`` array holds a whole group in one row, so its size is that of the
    largest group; :func:`duplicate_members` gives the same membership one row per
    copy for collections where a group may be very large.
    """
    reviews = _suspects(reviews, id_col)
    fields = [c for c in reviews.columns if c != id_col]
    keyed = reviews.select(id_col, "asin", "reviewerID", "unixReviewTime",
                           *[_groupable(reviews, c).alias(f"__k_{c}") for c in fields])
    groups = keyed.groupBy(*[f"__k_{c}" for c in fields]).agg(
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.min(id_col).alias("first_id"),
        F.first("asin").alias("asin"),
        F.first("reviewerID").alias("reviewerID"),
        F.first("unixReviewTime").alias("unixReviewTime"),
        F.array_sort(F.collect_list(id_col)).alias("ids"))
    return groups.where(F.col("copies") >= 2).select(
        "first_id", "asin", "reviewerID", "unixReviewTime", "copies", "ids")


def duplicate_members(reviews: DataFrame, id_col: str = "_id") -> DataFrame:
    """One row per copy in a group of two or more rows equal in every field but
    ``id_col``: the group's first_id (smallest id), the copy's id, and copies.

    Group sizes and smallest ids are aggregates combined before the shuffle, so
    one row per group leaves each task; the rows then find their group by an
    equi-join on the field values (null-safe, NaN equal to NaN). A group of any
    size stays spread over many tasks (adaptive execution splits a skewed join
    partition); no group is gathered into one row.
    """
    reviews = _suspects(reviews, id_col)
    fields = [c for c in reviews.columns if c != id_col]
    keys = [f"__k_{c}" for c in fields]
    keyed = reviews.select(id_col, *[_groupable(reviews, c).alias(k)
                                     for c, k in zip(fields, keys)])
    groups = (keyed.groupBy(*keys)
              .agg(F.count(F.lit(1)).cast("long").alias("copies"),
                   F.min(id_col).alias("first_id"))
              .where(F.col("copies") >= 2)
              .select("first_id", "copies", *[F.col(k).alias(f"__g{k}") for k in keys]))
    same = [keyed[k].eqNullSafe(groups[f"__g{k}"]) for k in keys]
    return keyed.join(groups, same).select("first_id", id_col, "copies")
