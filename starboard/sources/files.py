"""CSV and JSON staging, exports and snapshots.

CSV is written with a header, quotes doubled, no trimming of blanks, null as an
empty unquoted cell and the empty string as ``""``; it is read back with an
explicit schema bound by header name (never by position), quoted line breaks
allowed, and FAILFAST so a cell or header that does not fit fails the read.
JSON staging writes one object per line and reads it back with the declared
schema.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.functions.dates import DEFAULT_MONTHS, cutoff_epoch_value

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    # Quoted line breaks make a CSV file unsplittable: one task reads each file whole.
    "maxRecordsPerFile": "1000000",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
}

#: Snapshots moved to their keys at the same time.
MOVES_AT_ONCE = 16

# The reader reports a quoted empty field as this marker (an unquoted empty field
# is null); string columns then turn it back into the empty string. Without it
# both would read as null.
EMPTY_MARKER = "\u0000empty\u0000"


class HeaderMismatch(ValueError):
    """A staged file's header lacks a declared column."""


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False
              ) -> None:
    """Write a folder of header CSV part files (one file when the frame is known small)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a staged CSV folder, from its header line."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path).columns


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV against ``schema``, binding columns by header name.

    The file order comes from the header; each declared column keeps its
    declared type whatever its position, so two swapped columns cannot load
    into each other. A header lacking a declared column raises.
    """
    header = csv_header(spark, path)
    declared = {f.name: f for f in schema.fields}
    missing = [n for n in declared if n not in header]
    if missing:
        raise HeaderMismatch(f"header {header} lacks declared columns {missing}")
    in_file_order = T.StructType([
        declared.get(n, T.StructField(n, T.StringType())) for n in header])
    df = (spark.read.options(**CSV_READ_OPTIONS).option("emptyValue", EMPTY_MARKER)
          .option("enforceSchema", "false").schema(in_file_order).csv(path))
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])


def export_csv(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Write the given columns as header CSV and return them read back by name."""
    spark = df.sparkSession
    write_csv(df.select(*columns), path)
    schema = T.StructType([df.schema[c] for c in columns])
    return read_csv_typed(spark, path, schema)


def staged_json_name(logical_date) -> str:
    """Staged file name of a run: ``<yyyy-MM-dd HH:mm:ss>+00:00.json`` in UTC."""
    if isinstance(logical_date, str):
        logical_date = _dt.datetime.fromisoformat(logical_date.replace("Z", "+00:00"))
    if logical_date.tzinfo is not None:
        logical_date = logical_date.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return f"{logical_date:%Y-%m-%d %H:%M:%S}+00:00.json"


def stage_json(df: DataFrame, root: str, logical_date, schema: T.StructType) -> DataFrame:
    """Stage rows as JSON lines named after the run date; return them read back.

    Staging the same run date again replaces the earlier files; they are kept under their
    name with ``.replaced-<tag>`` added.
    """
    spark, tag, root = df.sparkSession, uuid.uuid4().hex[:12], root.rstrip("/")
    path, aside = f"{root}/{staged_json_name(logical_date)}", f"{root}/_writing-{tag}"
    df.write.json(aside)  # overwriting in place fails on the colons of the name
    _publish(spark, aside, path, tag)
    return read_json(spark, path, schema)


def _publish(spark: SparkSession, made: str, key: str, tag: str) -> None:
    """Move the finished folder ``made`` to ``key``, setting aside what was there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(made).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(key).getParent())
    if fs.exists(path(key)):
        fs.rename(path(key), path(f"{key}.replaced-{tag}"))
    if not fs.rename(path(made), path(key)):
        raise OSError(f"could not publish {key}")


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines read with a declared schema, no inference; NaN is accepted."""
    return (spark.read.schema(schema).option("allowNonNumericNumbers", "true")
            .option("mode", "FAILFAST").json(path))


def snapshot_relpath(pipeline: str, as_of, cutoff: int) -> str:
    as_of = str(as_of)[:10]
    return f"{pipeline}/{as_of}/{int(cutoff)}.0.csv"


def publish_snapshot(df: DataFrame, root: str, pipeline: str, as_of, cutoff: int,
                     small: bool = True) -> str:
    """Store a result under ``<pipeline>/<as_of>/<cutoff>.0.csv`` below ``root``.

    Writing a key again replaces only that key. Returns the relative path.
    """
    rel = snapshot_relpath(pipeline, as_of, cutoff)
    write_csv(df, f"{root.rstrip('/')}/{rel}", mode="overwrite", single_file=small)
    return rel


def publish_snapshots(df: DataFrame, root: str, pipeline: str,
                      months: int = DEFAULT_MONTHS) -> None:
    """Store the rows of every run date (``as_of``) under that date's own snapshot key.

    One job writes all of them aside, one file each; every finished file is then moved to
    its key, and keys of other dates are left alone. A snapshot that was there before is
    kept under its name with ``.replaced-<tag>`` added.
    """
    spark, tag, top = df.sparkSession, uuid.uuid4().hex[:12], f"{root.rstrip('/')}/{pipeline}"
    aside = f"{top}/_writing-{tag}"
    (df.repartition("as_of").write.partitionBy("as_of").options(**CSV_WRITE_OPTIONS)
     .option("maxRecordsPerFile", "0").csv(aside))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(aside).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    held = {status.getPath().getName() for status in fs.listStatus(path(top))}

    def publish(snapshot: str) -> None:
        folder, file = snapshot.rsplit("/", 1)
        as_of = folder.rsplit("as_of=", 1)[1]
        key = f"{top.rsplit('/', 1)[0]}/{snapshot_relpath(pipeline, as_of, cutoff_epoch_value(as_of, months))}"
        name = key.rsplit("/", 1)[1]
        if as_of in held:
            if fs.exists(path(key)):
                fs.rename(path(key), path(f"{key}.replaced-{tag}"))
            moved = fs.rename(path(snapshot), path(key))
        else:  # the date's folder moves whole
            moved = fs.rename(path(snapshot), path(folder, name)) and fs.rename(path(folder), path(top, as_of))
        if not moved:
            raise OSError(f"could not publish {key}")

    made = [status.getPath().toString() for status in fs.globStatus(path(f"{aside}/as_of=*/part-*"))]
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:  # a move is a request that mostly waits
        list(pool.map(publish, made))


def read_snapshot(spark: SparkSession, root: str, rel: str, schema: T.StructType) -> DataFrame:
    return read_csv_typed(spark, f"{root.rstrip('/')}/{rel}", schema).withColumn(
        "path", F.lit(rel))
