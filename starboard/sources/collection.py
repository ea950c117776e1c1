"""Reading the review collection and the other inputs with declared schemas.

The collection is read as a Parquet (or JSON Lines) export with the declared
sparse schema: an absent field reads as null, nothing is inferred. A document
database connector is another ``fmt`` with its own ``options``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.functions.dates import cutoff_epoch
from starboard.schemas import (
    BOARD_SCHEMA, EXCLUDED_FIELDS, RAW_FIELDS, REVIEW_DOCS_SCHEMA, REVIEW_SCHEMA,
)

DAG_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("logical_date", T.TimestampType()),
    T.StructField("run_type", T.StringType()),
    T.StructField("state", T.StringType()),
])


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """The review collection with the declared thirteen-field schema."""
    return (spark.read.format(fmt).options(**(options or {})).schema(REVIEW_SCHEMA)
            .load(path))


def read_review_docs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REVIEW_DOCS_SCHEMA).parquet(path)


def read_board(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BOARD_SCHEMA).parquet(path)


def read_dag_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAG_RUNS_SCHEMA).parquet(path)


def trailing_window_filter(as_of, months: int = 6) -> Column:
    """Reviews strictly after the run date's cutoff; no upper bound; null times out."""
    return F.col("unixReviewTime") > cutoff_epoch(as_of, months)


def scan_collection(spark: SparkSession, path: str, where: Column | None = None,
                    projection: list[str] | None = None, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """Read the collection, optionally filtered, with a projection.

    The default projection keeps every field except the five excluded ones, in
    the order the staged records carry them. The filter is applied before the
    projection so that it reaches the scan as a pushed filter.
    """
    df = read_reviews(spark, path, fmt, options)
    if where is not None:
        df = df.where(where)
    if projection is None:
        projection = [c for c in RAW_FIELDS if c not in EXCLUDED_FIELDS]
    return df.select(*projection)
