"""Exact duplicates found by sorting the texts.

Texts are equal when they are identical after lower-casing A-Z. The rows are
range-partitioned by sampled splitters and sorted inside each partition (Spark's
external sort), so equal texts end up next to each other; a pass over each sorted
partition compares every whole text with the one before it.

The sort key is the first bytes of the normalised text followed by the SHA-256 of
all of it, so splitters stay short however long the texts are. The identifier is
part of the order: a text copied into a third of all rows is spread over many
partitions instead of landing in one. Where a run of equal texts crosses a partition
border, its parts are joined by that digest, through a table of one row per partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.llm.tables import read_corpus, stored, text_or_empty, without
from starboard.operators.sizing import broadcast_if_bounded
from starboard.session import shuffle_partitions

#: Leading bytes of the normalised text in the sort key.
HEAD_BYTES = 32
#: Columns that the operator adds; input columns of these names are replaced.
ADDED = ["keep_id", "group_size", "kept", "text_sha256"]


@F.arrow_udf(T.BinaryType())
def content_key(texts: pa.Array) -> pa.Array:
    """First bytes and SHA-256 of each text, lower-cased in A-Z only."""
    keys = []
    for text in texts.cast(pa.binary()):
        low = text.as_py().lower()  # on bytes, only A-Z change
        keys.append(low[:HEAD_BYTES] + hashlib.sha256(low).digest())
    return pa.array(keys, pa.binary())


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in one sorted partition; drop the text."""
    part, run, last = TaskContext.get().partitionId(), -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        low = pc.ascii_lower(batch.column("_text"))
        before = pa.concat_arrays([pa.array([last], low.type), low.slice(0, len(low) - 1)])
        new = pc.fill_null(pc.not_equal(low, before), True)
        runs = pc.add(pc.cumulative_sum(new.cast(pa.int64())), run)
        run, last = runs[-1].as_py(), low[-1].as_py()
        yield pa.RecordBatch.from_arrays(
            [batch.column("_doc"), batch.column("_id"), batch.column("_key"),
             pa.array([part] * len(low), pa.int32()), runs, new],
            ["_doc", "_id", "_key", "_part", "_run", "_first"])


def _sorted_runs(docs: DataFrame, carry: list[str], text: str, id_col: str, keep: str
                 ) -> DataFrame:
    """Every row with its run of equal texts, runs across partition borders joined.

    ``_doc`` holds the carried columns; ``_first`` marks the row of each run that stays.
    """
    order = [F.col("_key"), F.asc_nulls_last("_id") if keep == "smallest"
             else F.desc_nulls_last("_id")]
    needed = dict.fromkeys([*carry, text])
    ordered = (docs.select(F.struct(*[docs[c] for c in needed]).alias("_row"),
                           docs[id_col].alias("_id"),
                           content_key(text_or_empty(text)).alias("_key"))
               .repartitionByRange(*order).sortWithinPartitions(*order)
               .select(F.struct(*[F.col("_row")[c].alias(c) for c in carry]).alias("_doc"),
                       "_id", "_key", F.coalesce(F.col("_row")[text], F.lit("")).alias("_text")))
    schema = T.StructType([*ordered.drop("_text").schema.fields,
                           T.StructField("_part", T.IntegerType()),
                           T.StructField("_run", T.LongType()),
                           T.StructField("_first", T.BooleanType())])
    runs = stored(ordered.mapInArrow(_number_runs, schema), "equal-texts")

    # One row per partition: does its first run continue the run that ended before it,
    # and where did that run begin? A run may fill several partitions.
    by_part = Window.orderBy("_part")
    ends = runs.groupBy("_part").agg(F.min_by("_key", "_run").alias("head"),
                                     F.max_by("_key", "_run").alias("tail"),
                                     F.max("_run").alias("last"))
    ends = ends.withColumn("goes_on", F.coalesce(
        F.col("head") == F.lag("tail").over(by_part), F.lit(False)))
    begins = F.when(~(F.col("goes_on") & (F.col("last") == 0)),
                    F.struct(F.col("_part").alias("part"), F.col("last").alias("run")))
    joined = (ends.withColumn("_begun", F.last(begins, ignorenulls=True).over(
        by_part.rowsBetween(Window.unboundedPreceding, -1)))
        .where("goes_on").select("_part", F.lit(0).cast("long").alias("_run"), "_begun"))
    joined = broadcast_if_bounded(joined, shuffle_partitions(docs.sparkSession))
    own = F.struct(F.col("_part").alias("part"), F.col("_run").alias("run"))
    return runs.join(joined, ["_part", "_run"], "left").select(
        "_doc", "_id", "_key", (F.col("_first") & F.col("_begun").isNull()).alias("_first"),
        F.coalesce("_begun", own).alias("_group"))


def mark_exact_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                          keep: str = "smallest", carry: list[str] | None = None) -> DataFrame:
    """One row per input row: the carried columns and its group of equal texts.

    Adds ``keep_id`` (identifier of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text). ``keep`` is ``smallest`` or ``largest``
    identifier. ``carry`` names the input columns to return, all by default; an input
    column with the name of an added one is left out.

    A null text counts as empty. Null identifiers come last, so such a row stays only in
    a group without any other. Of rows that repeat both text and identifier one stays. An
    empty table gives an empty result.
    """
    docs_out = without(docs, ADDED)
    carry = [c for c in docs_out.columns if carry is None or c in carry]
    runs = _sorted_runs(docs, carry, text, id_col, keep)
    groups = runs.groupBy(F.col("_group").alias("_same")).agg(
        F.max(F.when(F.col("_first"), F.col("_id"))).alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"))
    digest = F.lower(F.hex(F.substring("_key", -32, 32)))
    # Null-safe equality shuffles both sides anew, which lets Spark split a large group.
    return runs.join(groups, F.col("_group").eqNullSafe(F.col("_same"))).select(
        "_doc.*", "keep_id", "group_size", F.col("_first").alias("kept"),
        digest.alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                          keep: str = "smallest") -> DataFrame:
    """The input less all but one row of each group of equal texts, columns unchanged."""
    return _sorted_runs(docs, docs.columns, text, id_col, keep).where("_first").select("_doc.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts; the largest ``doc_id`` stays."""
    docs = read_corpus(spark, data_dir, "documents")
    return mark_exact_duplicates(docs, keep="largest", carry=["doc_id"])
