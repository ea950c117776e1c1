"""The input tables of a data folder and the output folder of a job.

Every job takes the folder holding the input tables (``<dir>/<name>.parquet``)
and, optionally, ``out_root``: the folder its tables, stages and snapshots go
to. Without one, a fresh folder under the session's shared checkpoint folder is
used, so two runs never write over each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starboard.session import work_dir
from starboard.sources.collection import (
    read_board, read_dag_runs, read_review_docs, read_reviews, table_file,
)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review collection ``game_reviews``."""
    return read_reviews(spark, table_file(data_dir, "game_reviews"))


def review_docs(spark: SparkSession, data_dir: str, min_partitions: int | None = None
                ) -> DataFrame:
    """Staged JSON lines ``review_docs`` in at least ``min_partitions`` partitions.

    Parsing costs far more than reading, so a staged file that Spark can only
    read as a few splits (one row group) is dealt out round-robin first. A scan
    that already has enough splits is left alone. The default is one partition
    for each core; 0 never adds the shuffle. The rows are the same either way.
    """
    docs = read_review_docs(spark, table_file(data_dir, "review_docs"))
    if min_partitions is None:
        min_partitions = spark.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < min_partitions:
        docs = docs.repartition(min_partitions)
    return docs


def board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard as published before a run, ``board_state``."""
    return read_board(spark, table_file(data_dir, "board_state"))


def dag_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run calendar ``dag_runs``."""
    return read_dag_runs(spark, table_file(data_dir, "dag_runs"))


def output_root(spark: SparkSession, job: str, out_root: str | None) -> str:
    """``out_root`` if given, else a fresh folder for this run of ``job``."""
    return out_root.rstrip("/") if out_root else work_dir(spark, job)
