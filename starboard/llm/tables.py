"""The corpus tables, and tables kept between the steps of one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.session import work_dir
from starboard.sources.collection import table_file


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder: ``documents``, ``pages`` or ``labels``."""
    return spark.read.parquet(table_file(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Steps that number rows or cut ranges must not be evaluated twice: a second
    evaluation, or a retry after a lost executor, could number or cut differently.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns that an operator is about to add under the same names."""
    taken = {n.lower() for n in names}
    return df.select(*[df[c] for c in df.columns if c.lower() not in taken])
