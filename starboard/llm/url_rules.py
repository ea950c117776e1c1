"""Allowing and blocking pages by rules on host and path.

A rule fits its host and all subdomains, where the path starts with the rule's path; the
longest fitting rule wins. Hosts are written with their labels reversed, so host and path
make one key, and a rule covers the interval of all keys that begin with its own.

Rules and pages meet in a sort-merge range join. A sweep over the interval ends of the
rules keeps the stack of rules that are open and notes which is on top from there on. Each
page address, once for each domain level above it, then finds the last such note before
its key. The sorted keys are range-partitioned; one row per partition carries the note in
force across its border. Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.llm.tables import read_corpus, stored
from starboard.operators.sizing import broadcast_if_bounded
from starboard.session import shuffle_partitions

#: The rules that ``judged_pages`` applies.
PAGE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"),
              ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDED = ["host", "path", "rule", "verdict"]


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host_of(url: Column) -> Column:
    """From the first ``://`` to the path, query, fragment or end, lower-cased in A-Z."""
    found = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host to the query, fragment or end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Reversed labels and path as bytes; no host holds the slash between them."""
    return F.encode(F.concat(F.array_join(labels, "."), F.lit("/"), path), "UTF-8")


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _tops(rules: DataFrame) -> DataFrame:
    """From each ``key`` on, the rule on top of the stack of open ones (``top``), if any."""
    opened = rules.where("host <> ''").select(
        "host", _key(_labels(F.col("host")), F.col("path")).alias("key"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.col("host"),
                 F.concat("host", "path").alias("rule"), F.col("verdict")).alias("opens"))
    opened = opened.groupBy("host", "key").agg(F.max("opens").alias("opens"))
    # 0xFF occurs in no UTF-8 text, so this key follows all that begin with the rule's.
    closed = opened.select("host", F.concat("key", F.lit(b"\xff")).alias("key"),
                           F.lit(None).cast(opened.schema["opens"].dataType).alias("opens"))
    step = F.when(F.col("opens").isNull(), -1).otherwise(1)
    # Only rules of one host nest in each other.
    depth = F.sum(step).over(Window.partitionBy("host").orderBy("key"))
    top = F.last("opens", ignorenulls=True).over(Window.partitionBy("host", "depth").orderBy("key"))
    return opened.unionByName(closed).withColumn("depth", depth).select(
        "key", F.when(F.col("depth") > 0, top).alias("top"))


def _fitting(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``host`` and ``path``, where there is one."""
    # No rule fits more labels of a host than the longest one has.
    most = rules.select(F.max(F.size(_labels(F.col("host"))))).first()[0] or 1
    levels = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(most)))
    probes = (urls.withColumn("labels", _labels(F.col("host")))
              .select("host", "path", "labels", F.explode(levels).alias("level"))
              .select(_key(F.slice("labels", F.lit(1), F.col("level")), F.col("path")).alias("key"),
                      F.struct("host", "path").alias("url")))
    notes = _tops(rules).select("key", F.struct("top").alias("note"))
    both = probes.unionByName(notes, allowMissingColumns=True)
    order = [F.col("key"), F.col("url.host"), F.col("url.path")]  # a note before its equals
    ranged = stored(both.repartitionByRange(*order).withColumn("part", F.spark_partition_id()),
                    "url-sweep")
    carried = ranged.groupBy("part").agg(F.max_by("note", F.when(F.col("note").isNotNull(), F.col("key"))).alias("note"))
    carried = carried.select("part", F.last("note", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    carried = broadcast_if_bounded(carried, shuffle_partitions(urls.sparkSession))
    here = F.last("note", ignorenulls=True).over(
        Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    found = ranged.withColumn("here", here).where("url IS NOT NULL").join(carried, "part", "left")
    return (found.select("url.*", F.coalesce("here", "carried")["top"].alias("top")).where("top IS NOT NULL")
            .groupBy("host", "path").agg(F.max("top").alias("top")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
               ) -> DataFrame:
    """The input with ``host``, ``path``, the winning ``rule`` and its ``verdict``.

    ``rules`` has the columns host, path and verdict. Where no rule fits, ``rule`` is null
    and the verdict is ``default``. A null url, or one without ``://``, has empty host and
    path, which no rule fits. Of rules with the same host and path the greatest verdict
    counts (``block`` over ``allow``); of equally long ones the longer host. Rules without
    a host fit nothing. Input columns named like added ones are replaced.
    """
    host, path = host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path")
    fitting = _fitting(pages.select(host, path).where("host <> ''").distinct(), rules)
    kept = [c for c in pages.columns if c.lower() not in ADDED]
    return pages.select(*[pages[c] for c in kept], host, path).join(
        fitting, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("top.rule").alias("rule"),
        F.coalesce("top.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address under ``PAGE_RULES``; others are allowed."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).drop("url")
