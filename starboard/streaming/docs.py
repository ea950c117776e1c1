"""Staged-document stream jobs: validation, de-duplication and the merge by ``_id``.

Each micro-batch is parsed once. Outputs are appended per batch id, exactly
once (see ``starboard.streaming.common``), and anything that depends on rows of
other batches (the first delivery of a repeated line, the latest delivery of an
``_id``) is resolved when read, by a keyed ``min_by`` / ``max_by`` that combines
map-side. The result therefore does not depend on how lines are split into
batches or in which order they arrive, and needs no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.plans import inputs
from starboard.plans.staged import (
    COLLECTION_TABLE, PARSED_COLUMNS, QUARANTINE_COLUMNS, merge_into_table, parsed_lines,
    read_collection, valid_reviews,
)
from starboard.schemas import REVIEW_DOCS_SCHEMA, REVIEW_FIELDS, REVIEW_SCHEMA
from starboard.sources import tables
from starboard.sources.collection import table_file
from starboard.streaming.common import file_stream, read_batches, run_until_drained, write_batch

PARSED_SCHEMA = T.StructType(
    [REVIEW_DOCS_SCHEMA["doc_seq"], REVIEW_DOCS_SCHEMA["batch_name"],
     REVIEW_DOCS_SCHEMA["ingested_at"], T.StructField("reason", T.StringType())]
    + REVIEW_SCHEMA.fields)
QUARANTINE_SCHEMA = T.StructType(PARSED_SCHEMA.fields + [REVIEW_DOCS_SCHEMA["doc"]])


def run_doc_ingest(spark: SparkSession, source: str, root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append valid lines to ``staging`` and bad lines to ``quarantine``; return all
    parsed lines once drained."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_lines(batch).persist()
        try:
            write_batch(parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS),
                        root, "staging", batch_id)
            write_batch(parsed.where(F.col("reason").isNotNull())
                        .select(*PARSED_COLUMNS, "doc"), root, "quarantine", batch_id)
        finally:
            parsed.unpersist()

    stream = file_stream(spark, source, REVIEW_DOCS_SCHEMA, max_files_per_trigger)
    run_until_drained(stream, handle, f"{root}/_checkpoints/doc_ingest")
    staging = read_batches(spark, root, "staging", PARSED_SCHEMA)
    quarantine = read_batches(spark, root, "quarantine", QUARANTINE_SCHEMA)
    return staging.unionByName(quarantine.select(*PARSED_COLUMNS))


def streaming_doc_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate staged review lines as they arrive, restartable from a checkpoint."""
    root = inputs.output_root(spark, "streaming_doc_ingest", out_root)
    return run_doc_ingest(spark, table_file(data_dir, "review_docs"), root,
                          max_files_per_trigger)


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per distinct ``doc``: the one with the smallest ``doc_seq``."""
    best = rows.groupBy("doc").agg(F.min_by(
        F.struct("doc_seq", "batch_name", "ingested_at"), F.col("doc_seq")).alias("__r"))
    return best.select("__r.doc_seq", "__r.batch_name", "__r.ingested_at", "doc")


def run_doc_dedup(spark: SparkSession, source: str, root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each batch's first delivery per distinct line; resolve across batches on read."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_deliveries(batch), root, "first_seen", batch_id)

    stream = file_stream(spark, source, REVIEW_DOCS_SCHEMA, max_files_per_trigger)
    run_until_drained(stream, handle, f"{root}/_checkpoints/doc_dedup")
    seen = read_batches(spark, root, "first_seen", REVIEW_DOCS_SCHEMA)
    return first_deliveries(seen)


def streaming_dedup_docs(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop verbatim re-sent staged lines, keeping the first delivery of each."""
    root = inputs.output_root(spark, "streaming_dedup_docs", out_root)
    return run_doc_dedup(spark, table_file(data_dir, "review_docs"), root,
                         max_files_per_trigger)


def run_doc_merge(spark: SparkSession, source: str, collection: DataFrame, root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each batch's valid lines into the table ``collection`` (which starts as
    ``collection``) and quarantine its bad ones; return the table once drained.

    The table is current after every batch, and may also be merged into by batch jobs. A
    replayed batch changes nothing, as its lines carry the stamps of the rows they left.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_lines(batch).persist()
        try:
            write_batch(parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS),
                        root, "quarantine", batch_id)
            merge_into_table(spark, collection, valid_reviews(parsed), root)
        finally:
            parsed.unpersist()

    stream = file_stream(spark, source, REVIEW_DOCS_SCHEMA, max_files_per_trigger)
    run_until_drained(stream, handle, f"{root}/_checkpoints/doc_merge")
    if not tables.is_complete(spark, tables.table_path(root, COLLECTION_TABLE)):
        return collection.select(*REVIEW_FIELDS)  # no batch has arrived yet
    return read_collection(spark, root).select(*REVIEW_FIELDS)


def streaming_merge_docs(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge staged review documents into the collection by ``_id`` as they arrive."""
    root = inputs.output_root(spark, "streaming_merge_docs", out_root)
    return run_doc_merge(spark, table_file(data_dir, "review_docs"),
                         inputs.reviews(spark, data_dir), root, max_files_per_trigger)
