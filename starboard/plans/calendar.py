"""Run-calendar jobs: cutoff dates, cutoff epochs and snapshot keys of each run.

Every figure is a Column expression over ``dag_runs``, independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.functions.dates import (
    DEFAULT_MONTHS, date_to_epoch, months_back as months_back_col, pipeline_of,
    snapshot_name, snapshot_path, utc_date,
)
from starboard.plans import inputs


def run_cutoffs(runs: DataFrame, months: int = DEFAULT_MONTHS) -> DataFrame:
    """dag_id, run_id, as_of (UTC date of the run), cutoff_date and cutoff_epoch."""
    with_date = runs.select("dag_id", "run_id", utc_date("logical_date").alias("as_of"))
    with_cut = with_date.withColumn("cutoff_date", months_back_col(F.col("as_of"), months))
    return with_cut.withColumn("cutoff_epoch", date_to_epoch(F.col("cutoff_date")))


def months_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's date and the same day six calendar months earlier, clamped."""
    return run_cutoffs(inputs.dag_runs(spark, data_dir)).select(
        "dag_id", "run_id", "as_of", "cutoff_date")


def date_to_epoch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's cutoff date and the epoch seconds of its UTC midnight."""
    return run_cutoffs(inputs.dag_runs(spark, data_dir)).select(
        "dag_id", "run_id", "cutoff_date", "cutoff_epoch")


def snapshot_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's snapshot object name and ``<pipeline>/<as_of>/<name>`` path."""
    cut = run_cutoffs(inputs.dag_runs(spark, data_dir))
    return cut.select(
        "dag_id", "run_id",
        snapshot_name(F.col("cutoff_epoch")).alias("snapshot_name"),
        snapshot_path(pipeline_of("dag_id"), F.col("as_of"), F.col("cutoff_epoch"))
        .alias("snapshot_path"))
