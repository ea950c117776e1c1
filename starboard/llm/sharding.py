"""Shuffled shards in two passes.

Pass one scatters the rows uniformly over buckets that fit in memory, by a seeded hash.
Pass two shuffles each bucket (Fisher-Yates) and writes it. The buckets in order are a
random order of all rows; it is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.llm.tables import read_corpus, text_or_empty, without
from starboard.operators.sizing import broadcast_if_bounded
from starboard.session import shuffle_partitions, work_dir

#: Text bytes meant for one bucket.
BUCKET_BYTES = 32 << 20
#: Tasks that buckets are dealt out to, for each shuffle partition of the session, at most.
BUCKET_TASKS = 10
#: Rows handed to Spark at a time.
BATCH_ROWS = 1_000


def _shuffler(seed: int):
    """Reads rows (doc, hash, bucket) sorted by bucket, and puts each bucket in random order."""
    def shuffled(bucket: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts)
        # Rows arrive in any order; sorting them first makes reruns agree.
        rows = rows.take(pa.compute.sort_indices(rows["hash"]))
        order = np.random.default_rng([seed, bucket]).permutation(rows.num_rows)
        places = pa.array(np.arange(rows.num_rows), pa.int64())
        yield from pa.table([rows["doc"].take(order), rows["bucket"], places],
                            ["doc", "bucket", "place"]).to_batches(BATCH_ROWS)

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            for start, stop in pairwise([0, *(np.flatnonzero(np.diff(buckets)) + 1), len(buckets)]):
                if start == stop:
                    continue
                if held and buckets[start] != current:
                    yield from shuffled(current, held)
                    held = []
                current = int(buckets[start])
                held.append(batch.slice(start, stop - start))
        if held:
            yield from shuffled(current, held)
    return shuffle


def write_shards(docs: DataFrame, shards: int = 16, seed: int = 1, text: str = "text",
                 id_col: str = "doc_id", out: str | None = None,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the rows as ``shards`` shuffled Parquet shards; return them as read back.

    Adds ``shard`` (from 0) and ``slot`` (a row's place in its shard, from 0, without
    gaps); input columns of these names are left out. ``out`` must not exist; without
    it a new folder under the session's checkpoint folder is used. Null texts and
    identifiers are rows like others. Rows that repeat identifier and text fall into one
    bucket. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    out = out or work_dir(spark, "shards")
    docs = without(docs, ["shard", "slot"])
    size = docs.select(F.sum(F.octet_length(text_or_empty(text)) + 1)).first()[0] or 1
    buckets = ceil(size / bucket_bytes)
    digest = F.xxhash64(F.lit(seed), docs[id_col], docs[text])
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                       digest.alias("hash"), F.pmod(digest, F.lit(buckets)).alias("bucket"))
    counts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    # One row per bucket: where it starts, and how many rows there are in all.
    starts = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"),
                           F.sum("n").over(Window.partitionBy()).alias("total"))
    schema = T.StructType([rows.schema["doc"], T.StructField("bucket", T.LongType()),
                           T.StructField("place", T.LongType())])
    # Buckets are dealt out by number, so that every task gets as many as any other.
    tasks = min(buckets, BUCKET_TASKS * shuffle_partitions(spark))
    dealt = rows.repartitionById(tasks, (F.col("bucket") % tasks).cast("int")).sortWithinPartitions("bucket")
    placed = (dealt.mapInArrow(_shuffler(seed), schema)
              .join(broadcast_if_bounded(starts, buckets), "bucket")
              .withColumn("at", F.col("start") + F.col("place"))
              .withColumn("shard", F.expr(f"cast(at * {shards} div total AS int)"))
              .withColumn("slot", F.expr(f"at - (shard * total + {shards - 1}) div {shards}")))
    schema = T.StructType([*docs.schema.fields, T.StructField("slot", T.LongType()),
                           T.StructField("shard", T.IntegerType())])
    (placed.select("doc.*", "slot", "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(out))
    return spark.read.schema(schema).parquet(out)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into 16 shuffled shards and list where each of them went."""
    rows = write_shards(read_corpus(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", (F.octet_length(text_or_empty("text")) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty("text")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
