"""Tables with safe replacement on plain Parquet folders.

A table is a folder holding immutable versions ``v-<version>-<tag>/`` and a
commit log ``_commits/``. A write goes to a fresh version folder; only once
Spark has committed that job (and the new rows passed every check, which run
lazily while writing) is an empty marker named after the folder added to the
log. Readers take the latest committed version, so a failed or rejected write
leaves the previous table readable and unchanged, and a table can be read
while its next version is written (an upsert reads the old version and writes
the new one). Single writer per table is assumed.

Tables of which a job rewrites only some partitions are plain partitioned Parquet
(``overwrite_partitions``), replaced by Spark's dynamic partition overwrite.

Append-only tables (one part per micro-batch) keep the same kind of log under
``_batches/``, one marker per committed batch id.

The logs are read and written through the path's Hadoop file system, so
keeping them costs no Spark job.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class EmptyReplacement(ValueError):
    """A replacement would leave the table empty and that was not asked for."""


class LoadMismatch(RuntimeError):
    """The rows loaded differ from the rows offered."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _markers(spark: SparkSession, folder: str) -> list[str]:
    """Names of the markers in a log folder (none if it does not exist)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def _mark(spark: SparkSession, folder: str, name: str, content: str = "") -> None:
    fs, hpath = _fs(spark, f"{folder}/{name}")
    out = fs.create(hpath, False)
    out.write(bytearray(content.encode()))
    out.close()


def _committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    return _markers(spark, f"{table_path(root, name)}/_commits")


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the latest committed version, or None if the table does not exist."""
    done = _committed_versions(spark, root, name)
    return f"{table_path(root, name)}/{done[-1]}" if done else None


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return current_version(spark, root, name) is not None


def has_version(spark: SparkSession, root: str, name: str, version: str) -> bool:
    """Whether ``version`` of the table has been committed."""
    return any(m.startswith(f"v-{version}-") for m in _committed_versions(spark, root, name))


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
               ) -> DataFrame:
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} does not exist under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_table(df: DataFrame, root: str, name: str, allow_empty: bool = True,
                version: str | None = None) -> DataFrame:
    """Write ``df`` as the table's new version and commit it; return the table as read back.

    The previous version stays current if the write fails, if a check inside
    ``df`` raises, or if the result is empty while ``allow_empty`` is False.
    ``version`` names the version (it must sort after every earlier one); a
    version already committed is not written again, so a replayed step is a
    no-op. Without it the version is named from the clock.
    """
    spark = df.sparkSession
    if version is not None and has_version(spark, root, name, version):
        return read_table(spark, root, name)
    version = version or f"{time.time_ns():020d}"
    # Every attempt writes a fresh folder; only the marker makes it current.
    folder = f"v-{version}-{uuid.uuid4().hex[:8]}"
    path = f"{table_path(root, name)}/{folder}"
    if allow_empty:
        df.write.mode("errorifexists").parquet(path)
    else:
        rows = Observation(f"rows_{name}")
        df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
        if int(rows.get["n"]) == 0:
            raise EmptyReplacement(f"refusing to replace table {name} with no rows")
    _mark(spark, f"{table_path(root, name)}/_commits", folder)
    return spark.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table kept in partitions was written to the end at least once."""
    return "_complete" in _markers(spark, path)


def overwrite_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replace the partitions ``by`` that ``df`` has rows for; all others stay as they are.

    ``df`` may read the same table. Spark swaps the partitions in one after the other once
    all are written, so a job that fails meanwhile has to be repeated.
    """
    # Spark evens out the files: small partitions are gathered, large ones split.
    (df.hint("rebalance", F.col(by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path))
    if not is_complete(df.sparkSession, path):
        _mark(df.sparkSession, path, "_complete")


def create_empty_table(spark: SparkSession, root: str, name: str, schema: T.StructType
                       ) -> DataFrame:
    """Create the table with ``schema`` and no rows, unless it exists; return it.

    An existing table is left as it is, so creating twice is harmless.
    """
    if table_exists(spark, root, name):
        return read_table(spark, root, name, schema)
    return write_table(spark.createDataFrame([], schema), root, name)


def load_truncate(df: DataFrame, root: str, name: str, allow_empty: bool = False) -> DataFrame:
    """Replace the whole table with ``df``, creating it if absent."""
    return write_table(df, root, name, allow_empty=allow_empty)


def load_with_count(df: DataFrame, root: str, name: str, offered: int | None = None) -> DataFrame:
    """Load ``df`` as the table's contents and report rows loaded out of rows offered.

    The offered rows are counted while they are written (an observed metric,
    no second pass over the input); the loaded rows are counted on the table.
    ``offered`` gives that number where ``df`` has passed a stage that could lose rows.
    The report is kept as table ``<name>_report``; a mismatch raises once it is written.
    """
    spark = df.sparkSession
    obs = Observation(f"offered_{name}")
    table = write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, name)
    offered = int(obs.get["rows"]) if offered is None else offered
    loaded = table.count()
    report = spark.createDataFrame(
        [(name, offered, loaded, offered == loaded)],
        "table_name string, rows_offered bigint, rows_loaded bigint, ok boolean")
    report = write_table(report, root, f"{name}_report")
    if offered != loaded:
        raise LoadMismatch(f"{name}: loaded {loaded} of {offered} rows")
    return report


def append_batch(df: DataFrame, root: str, name: str, batch_id: int) -> bool:
    """Append ``df`` to an append-only table as batch ``batch_id``, exactly once.

    Returns False (writing nothing) when the batch id is already committed.
    """
    spark = df.sparkSession
    log = f"{table_path(root, name)}/_batches"
    prefix = f"b-{batch_id:012d}-"
    if any(m.startswith(prefix) for m in _markers(spark, log)):
        return False
    folder = f"{prefix}{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{table_path(root, name)}/{folder}")
    _mark(spark, log, folder)
    return True


def read_appended(spark: SparkSession, root: str, name: str, schema: T.StructType,
                  after: int = -1) -> DataFrame:
    """Every committed batch of an append-only table later than batch ``after`` (one attempt
    per batch id)."""
    first = {}
    for marker in _markers(spark, f"{table_path(root, name)}/_batches"):
        if int(marker.split("-")[1]) > after:
            first.setdefault(marker[:15], marker)
    if not first:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        *[f"{table_path(root, name)}/{m}" for m in sorted(first.values())])
