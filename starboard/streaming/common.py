"""Stream sources and replay-safe micro-batch outputs.

Every streaming job here reads its input as a file stream with a declared
schema and handles each micro-batch in ``foreachBatch``. A micro-batch writes
its output to a fresh folder and then commits it under its batch id; a batch
replayed after a failure (Spark re-runs the last uncommitted batch on restart)
finds its id committed and adds nothing, so no row counts twice. Nothing
is dropped for lateness: no watermark is set, and late rows land in whichever
batch reads them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starboard.session import is_local_path, local_path
from starboard.sources import tables


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder, or a single file's name).

    A file stream watches a folder; a single file is watched through its folder
    with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_local_path(path) and os.path.isfile(local_path(path)):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Append one micro-batch's rows once: a replayed batch id is skipped."""
    tables.append_batch(df, root, name, batch_id)


def read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 after: int = -1) -> DataFrame:
    """The committed micro-batch outputs of ``name`` later than batch ``after`` (empty if none)."""
    return tables.read_appended(spark, root, name, schema, after)


def run_until_drained(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint``; running again resumes after the last
    committed batch.
    """
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
