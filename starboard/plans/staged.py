"""Staged review documents: validation, quarantine, merge and late arrivals.

Daily runs stage review documents as raw JSON lines. A line is parsed once, on
Spark's VARIANT type, into the collection's declared fields; a line that is
not one JSON object, or lacks an ``_id``, a non-empty ``asin`` or an integer
``unixReviewTime``, is quarantined with the first reason that applies. Valid
lines are merged into the collection by ``_id``: per ``_id`` the latest delivery
(greatest ``ingested_at``, then ``doc_seq``) replaces the row whole.

Late arrivals are counted against the run calendar without pairing lines with
run dates: for a sorted set of run dates, "how many run dates up to day x" and
"how many run dates whose cutoff is up to day x" are step functions over a
calendar of days that spans the run calendar, not the data, so each line needs
three equi-join lookups into that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.functions.dates import DEFAULT_MONTHS, epoch_day, months_back, review_day, utc_date
from starboard.functions.docs import insertion_seconds, json_kind, parse_docs, with_single_object
from starboard.operators import stats
from starboard.operators.ranking import dense_ids
from starboard.operators.sizing import broadcast_if_bounded
from starboard.operators.upsert import latest_per_key, upsert
from starboard.plans import inputs
from starboard.plans.daily import DAILY_DAG, TOP_COLUMNS, daily_run_dates, top_k_for_dates
from starboard.schemas import REVIEW_DOCS_SCHEMA, REVIEW_FIELDS, REVIEW_SCHEMA
from starboard.sources import files, tables

#: Columns of a parsed staged line.
PARSED_COLUMNS = ["doc_seq", "batch_name", "ingested_at", "reason", *REVIEW_FIELDS]
#: Columns of a quarantined line.
QUARANTINE_COLUMNS = ["doc_seq", "batch_name", "ingested_at", "reason", "doc"]
#: Fields that a product's figures depend on.
FIGURE_FIELDS = ["_id", "asin", "overall", "unixReviewTime"]
#: Table of the merged review collection.
COLLECTION_TABLE = "collection"
#: Partitions that tables of product figures are kept in.
PRODUCT_PARTS = 32
#: Table of per-(asin, review_day) partial statistics kept current across merges.
PARTIALS_TABLE = "daily_partials"


# ---------------------------------------------------------------- building blocks

def parsed_lines(docs: DataFrame) -> DataFrame:
    """Every staged line with its reason (null when valid), typed fields and ``doc``."""
    return parse_docs(docs).select(*PARSED_COLUMNS, "doc")


def staged_lines(spark: SparkSession, data_dir: str, root: str, keep_doc: bool = True
                 ) -> DataFrame:
    """Parse the staged lines once and keep them as the work table ``parsed_lines``.

    Jobs that use the parsed lines more than once read this table instead of
    parsing again; it also cuts the lineage before the joins that follow. Jobs
    that never quarantine leave the raw text out (``keep_doc=False``).
    """
    parsed = parsed_lines(inputs.review_docs(spark, data_dir))
    if not keep_doc:
        parsed = parsed.drop("doc")
    return tables.write_table(parsed, root, "parsed_lines")


def valid_reviews(parsed: DataFrame) -> DataFrame:
    """Valid lines only, with their delivery stamps."""
    return parsed.where(F.col("reason").isNull())


def latest_deliveries(valid: DataFrame, fields: list[str] = REVIEW_FIELDS) -> DataFrame:
    """Per ``_id`` the valid line delivered last (``ingested_at``, then ``doc_seq``)."""
    cols = ["_id", *[c for c in fields if c != "_id"], "ingested_at", "doc_seq"]
    return latest_per_key(valid.select(*cols), "_id",
                          [F.col("ingested_at"), F.col("doc_seq")])


def insertion_month(id_col: str = "_id") -> Column:
    """Month in which a document was inserted (``yyyy-MM``), from the epoch seconds that its
    identifier begins with; ``other`` for identifiers of another form."""
    day = epoch_day(insertion_seconds(id_col))
    return F.coalesce(F.substring(day.cast("string"), 1, 7), F.lit("other"))


def _stamped(fields: list[str]) -> T.StructType:
    """Review fields with the stamps of the delivery that a row came from, and its partition."""
    return T.StructType([*[REVIEW_SCHEMA[c] for c in fields], REVIEW_DOCS_SCHEMA["ingested_at"],
                         REVIEW_DOCS_SCHEMA["doc_seq"], T.StructField("inserted", T.StringType())])


def read_collection(spark: SparkSession, root: str, name: str = COLLECTION_TABLE,
                    fields: list[str] = REVIEW_FIELDS) -> DataFrame:
    """The merged reviews under ``root``, with delivery stamps and partition."""
    return spark.read.schema(_stamped(fields)).parquet(tables.table_path(root, name))


def accepted_lines(spark: SparkSession, deliveries: DataFrame, root: str, name: str = COLLECTION_TABLE,
                   fields: list[str] = REVIEW_FIELDS) -> DataFrame:
    """Per ``_id`` the valid line delivered last, unless the merged reviews hold a later one."""
    new = latest_deliveries(deliveries, fields).withColumn("inserted", insertion_month())
    if not tables.is_complete(spark, tables.table_path(root, name)):
        return new
    held = read_collection(spark, root, name, fields).where("ingested_at IS NOT NULL").select(
        "_id", "inserted", F.struct("ingested_at", "doc_seq").alias("held"))
    later = (new["_id"] == held["_id"]) & (new["inserted"] == held["inserted"]) & (
        held["held"] > F.struct(new["ingested_at"], new["doc_seq"]))
    return new.join(held, later, "left_anti")


def merge_into_table(spark: SparkSession, reviews: DataFrame, deliveries: DataFrame, root: str,
                     name: str = COLLECTION_TABLE, fields: list[str] = REVIEW_FIELDS) -> DataFrame:
    """Merge valid lines into the table ``name`` under ``root``, which starts as ``reviews``;
    return its reviews.

    The table is partitioned by insertion month, and only months with an accepted line are
    written again. Each row keeps the stamps of the delivery it came from, so an older line
    that arrives later still loses, and merging lines again, wherever a failed merge stopped,
    gives the same table. One merge runs at a time.
    """
    path, schema = tables.table_path(root, name), _stamped(fields)
    new = accepted_lines(spark, deliveries, root, name, fields)
    if tables.is_complete(spark, path):
        new = tables.write_table(new.select(*schema.names), root, f"{name}_merging")
        # One row per month of the collection's life.
        months = [r[0] for r in new.select("inserted").distinct().collect()]
        current = read_collection(spark, root, name, fields).where(F.col("inserted").isin(months))
    else:
        current = reviews.select(*fields, *[F.lit(None).cast(schema[c].dataType).alias(c)
                                            for c in ("ingested_at", "doc_seq")], insertion_month().alias("inserted"))
    tables.overwrite_partitions(upsert(current, new, "_id", check=False), path, "inserted")
    return read_collection(spark, root, name, fields).select(*fields)


def merge_into_collection(collection: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The collection with each delivered ``_id`` replaced whole by its latest line."""
    winners = latest_deliveries(deliveries).select(*REVIEW_FIELDS)
    return upsert(collection.select(*REVIEW_FIELDS), winners, "_id", check=False)


def refresh_table(spark: SparkSession, collection: DataFrame, deliveries: DataFrame, root: str,
                  name: str, keys: list[str], build) -> DataFrame:
    """Bring table ``name``, figures that ``build`` computes from reviews for each of ``keys``,
    up to date with ``deliveries``. Without the table it is built from ``collection`` first.

    The reviews' fields that figures depend on are kept beside the table and merged like the
    collection. Only figures of keys that a replaced or accepted review belongs to are computed
    again, and only partitions (by a hash of the asin) that hold such a key are written. The
    keys are noted before the merge, so that the next refresh makes up for one that failed.
    """
    path, reviews, noted = tables.table_path(root, name), f"{name}_reviews", f"{name}_touched"
    day = review_day("unixReviewTime").alias("review_day")
    kept = build(collection.select(*FIGURE_FIELDS)).schema
    schema = T.StructType([*kept.fields, T.StructField("live", T.BooleanType()), T.StructField("part", T.IntegerType())])
    part = F.pmod(F.xxhash64("asin"), F.lit(PRODUCT_PARTS)).cast("int").alias("part")

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.select("asin", day).select(*keys).dropna()

    if not tables.is_complete(spark, path):
        merge_into_table(spark, collection, deliveries.limit(0), root, reviews, FIGURE_FIELDS)
        whole = build(read_collection(spark, root, reviews, FIGURE_FIELDS))
        tables.overwrite_partitions(whole.select("*", F.lit(True).alias("live"), part), path, "part")
        tables.write_table(keyed(collection.limit(0)), root, noted)
    new = accepted_lines(spark, deliveries, root, reviews, FIGURE_FIELDS)
    replaced = read_collection(spark, root, reviews, FIGURE_FIELDS).join(new.select("_id"), "_id", "left_semi")
    touched = tables.write_table(keyed(new).unionByName(keyed(replaced)).unionByName(
        tables.read_table(spark, root, noted)).distinct(), root, noted)
    merged = merge_into_table(spark, collection, deliveries, root, reviews, FIGURE_FIELDS)
    fresh = build(merged.select("*", day).join(touched, keys, "left_semi").drop("review_day"))
    # A key without reviews leaves a row that is not live: dynamic overwrite would keep the
    # old rows of a partition that has none.
    fresh = touched.join(fresh.withColumn("live", F.lit(True)), keys, "left").withColumn(
        "live", F.coalesce("live", F.lit(False))).withColumn("part", part)
    parts = [r[0] for r in touched.select(part).distinct().collect()]  # at most PRODUCT_PARTS
    table = spark.read.schema(schema).parquet(path)
    others = table.where(F.col("part").isin(parts)).join(touched, keys, "left_anti")
    tables.overwrite_partitions(others.unionByName(fresh), path, "part")
    tables.write_table(touched.limit(0), root, noted)
    return spark.read.schema(schema).parquet(path).where("live").select(*kept.names)


def maintained_partials(spark: SparkSession, collection: DataFrame, deliveries: DataFrame,
                        root: str) -> DataFrame:
    """The ``daily_partials`` table under ``root`` brought up to date with the
    deliveries; built from the collection first when the table is absent."""
    return refresh_table(spark, collection, deliveries, root, PARTIALS_TABLE,
                         ["asin", "review_day"], stats.daily_partials)


def run_day_counts(run_dates: DataFrame, months: int = DEFAULT_MONTHS) -> DataFrame:
    """A calendar ``(day, runs_le, cut_le)`` covering the run dates and their cutoffs.

    ``runs_le`` counts run dates on or before ``day``; ``cut_le`` counts run
    dates whose cutoff date is on or before ``day``. Days before the calendar
    count zero and days after it count everything (see ``lookup_counts``).
    """
    dated = run_dates.select("as_of", months_back(F.col("as_of"), months).alias("cut"))
    by_run = dated.groupBy(F.col("as_of").alias("day")).agg(F.count(F.lit(1)).alias("runs"))
    by_cut = dated.groupBy(F.col("cut").alias("day")).agg(F.count(F.lit(1)).alias("cuts"))
    span = dated.agg(F.date_sub(F.min("cut"), 1).alias("lo"), F.max("as_of").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per calendar day: the running sums run on one task over a bounded table.
    return (days.join(by_run, "day", "left").join(by_cut, "day", "left")
            .select("day",
                    F.sum(F.coalesce("runs", F.lit(0))).over(upto).alias("runs_le"),
                    F.sum(F.coalesce("cuts", F.lit(0))).over(upto).alias("cut_le")))


def lookup_counts(frame: DataFrame, calendar: DataFrame, day_col: str, prefix: str,
                  lo, hi) -> DataFrame:
    """Attach ``<prefix>runs_le`` and ``<prefix>cut_le`` for the date in ``day_col``."""
    clamped = F.least(F.greatest(F.col(day_col), F.lit(lo)), F.lit(hi))
    renamed = calendar.select(F.col("day").alias(f"{prefix}day"),
                              F.col("runs_le").alias(f"{prefix}runs_le"),
                              F.col("cut_le").alias(f"{prefix}cut_le"))
    # One row per day of the run calendar's span.
    side = broadcast_if_bounded(renamed, (hi - lo).days + 1)
    return (frame.withColumn(f"{prefix}day", clamped).join(side, f"{prefix}day")
            .drop(f"{prefix}day"))


def missed_run_bounds(valid: DataFrame, run_dates: DataFrame, months: int = DEFAULT_MONTHS
                      ) -> DataFrame | None:
    """Per valid line, the index range ``(lo, hi]`` of sorted run dates it missed.

    A run date d missed a line when the line's review date < d < its staging
    date and d's cutoff is before its review time. Cutoffs grow with d, so the
    last condition keeps a prefix of the sorted run dates: those whose cutoff
    date is on or before the line's review day (the date of time - 1 second).
    Returns None when there are no run dates.
    """
    calendar = run_day_counts(run_dates, months)
    span = calendar.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span is None or span["lo"] is None:
        return None
    lo, hi = span["lo"], span["hi"]
    t = F.col("unixReviewTime")
    lines = valid.select(
        "doc_seq", "_id", "asin", "unixReviewTime", "ingested_at",
        epoch_day(t).alias("__review_date"),
        F.date_sub(utc_date("ingested_at"), 1).alias("__before_staging"),
        review_day(t).alias("__review_day"))
    lines = lookup_counts(lines, calendar, "__review_date", "a_", lo, hi)
    lines = lookup_counts(lines, calendar, "__before_staging", "b_", lo, hi)
    lines = lookup_counts(lines, calendar, "__review_day", "c_", lo, hi)
    # Days before the calendar count zero; the clamp mapped them to its first day,
    # which by construction precedes every run date and cutoff.
    return lines.select(
        "doc_seq", "_id", "asin", "unixReviewTime", "ingested_at",
        F.col("a_runs_le").alias("lo"),
        F.least(F.col("b_runs_le"), F.col("c_cut_le")).alias("hi"))


# ---------------------------------------------------------------- jobs

def ingest_review_docs(spark: SparkSession, data_dir: str, out_root: str | None = None
                       ) -> DataFrame:
    """Parse every staged line; valid rows go to ``staging``, bad lines with their
    reason to ``quarantine``. Returns every parsed line."""
    root = inputs.output_root(spark, "ingest_review_docs", out_root)
    parsed = staged_lines(spark, data_dir, root)
    tables.write_table(valid_reviews(parsed).select(*PARSED_COLUMNS), root, "staging")
    tables.write_table(parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS),
                       root, "quarantine")
    return parsed.select(*PARSED_COLUMNS)


def quarantine_bad_reviews(spark: SparkSession, data_dir: str, out_root: str | None = None
                           ) -> DataFrame:
    """Write the staged lines that fail validation, verbatim with their reason."""
    root = inputs.output_root(spark, "quarantine_bad_reviews", out_root)
    parsed = parsed_lines(inputs.review_docs(spark, data_dir))
    bad = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return tables.write_table(bad, root, "quarantine")


def review_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged batch and reason (``valid`` for valid lines), the number of lines."""
    parsed = parse_docs(inputs.review_docs(spark, data_dir).select("batch_name", "doc"))
    return (parsed.groupBy("batch_name", F.coalesce("reason", F.lit("valid")).alias("reason"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines")))


def infer_sparse_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The union of top-level keys over staged objects: how many lines have each,
    how many hold null, and the JSON types of its other values."""
    docs = with_single_object(inputs.review_docs(spark, data_dir).select("doc"), "doc", "__v")
    entries = F.try_variant_get(F.col("__v"), "$", "map<string,variant>")
    pairs = docs.select(F.explode(entries).alias("field", "value"))
    kinds = pairs.select("field", json_kind(F.col("value")).alias("kind"))
    return kinds.groupBy("field").agg(
        F.count(F.lit(1)).cast("long").alias("docs"),
        F.count(F.when(F.col("kind") == "null", F.lit(1))).cast("long").alias("nulls"),
        F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))))
        .alias("types"))


def merge_review_docs(spark: SparkSession, data_dir: str, out_root: str | None = None
                      ) -> DataFrame:
    """Validate staged lines, quarantine bad ones, and merge the latest delivery per
    ``_id`` into the collection table."""
    root = inputs.output_root(spark, "merge_review_docs", out_root)
    parsed = staged_lines(spark, data_dir, root)
    tables.write_table(parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS),
                       root, "quarantine")
    return merge_into_table(spark, inputs.reviews(spark, data_dir), valid_reviews(parsed), root)


def row_digest(fields: list[str] = REVIEW_FIELDS) -> Column:
    """SHA-256 of a review's fields, alike for maps with the same entries in any order."""
    as_compared = {"style": F.array_sort(F.map_entries("style")), "overall": F.col("overall") + F.lit(0.0)}
    return F.sha2(F.to_json(F.struct(*[as_compared.get(c, F.col(c)).alias(c) for c in fields]),
                            {"ignoreNullFields": "false"}), 256)


def reconcile_deliveries(spark: SparkSession, data_dir: str, out_root: str | None = None
                         ) -> DataFrame:
    """Account for every staged line of each batch: rejected, superseded by a later delivery,
    or inserted, updated or found unchanged by the merge. Rows are compared by digest, so no
    review text is shuffled."""
    root = inputs.output_root(spark, "reconcile_deliveries", out_root)
    lines = tables.write_table(parsed_lines(inputs.review_docs(spark, data_dir)).select(
        "batch_name", "reason", "_id", "ingested_at", "doc_seq", row_digest().alias("digest")),
        root, "line_digests")
    last = latest_per_key(valid_reviews(lines), "_id", [F.col("ingested_at"), F.col("doc_seq")])
    held = inputs.reviews(spark, data_dir).select("_id", row_digest().alias("held"))
    merged = last.join(held, "_id", "left").groupBy("batch_name").agg(
        F.count_if(F.col("held").isNull()).alias("inserted"),
        F.count_if(F.col("held") != F.col("digest")).alias("updated"),
        F.count_if(F.col("held") == F.col("digest")).alias("unchanged"))
    offered = lines.groupBy("batch_name").agg(F.count(F.lit(1)).alias("offered"),
                                              F.count("reason").alias("rejected"))
    won = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("inserted", "updated", "unchanged")}
    return offered.join(merged, "batch_name", "left").select(
        "batch_name", "offered", "rejected",
        (F.col("offered") - F.col("rejected") - sum(won.values())).alias("superseded"),
        *[c.alias(name) for name, c in won.items()])


def remap_game_ids(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Each product's game_id before and after the staged lines are merged; null where the
    product is new or has lost its last review."""
    root = inputs.output_root(spark, "remap_game_ids", out_root)
    valid = valid_reviews(staged_lines(spark, data_dir, root, keep_doc=False))
    before = inputs.reviews(spark, data_dir).select("_id", "asin")
    after = upsert(before, latest_deliveries(valid, ["_id", "asin"]).select("_id", "asin"), "_id", check=False)
    return dense_ids(before, name="old_game_id").join(
        dense_ids(after, name="new_game_id"), "asin", "full").select("asin", "old_game_id", "new_game_id")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid staged reviews that daily runs missed, with how many runs missed each."""
    valid = valid_reviews(parse_docs(inputs.review_docs(spark, data_dir)))
    run_dates = daily_run_dates(inputs.dag_runs(spark, data_dir))
    bounds = missed_run_bounds(valid, run_dates)
    if bounds is None:
        return spark.createDataFrame(
            [], "doc_seq bigint, _id string, asin string, unixReviewTime bigint, "
                "ingested_at timestamp, missed_runs bigint")
    missed = (F.col("hi") - F.col("lo")).cast("long")
    return bounds.where(missed > 0).select(
        "doc_seq", "_id", "asin", "unixReviewTime", "ingested_at", missed.alias("missed_runs"))


def affected_run_dates(bounds: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Run dates lying in at least one line's missed range.

    The ranges are united with a difference array over run-date indexes: +1 where
    a range starts, -1 after it ends, added up per index (combined map-side) and
    summed in index order over at most one row per run date.
    """
    marks = bounds.where(F.col("hi") > F.col("lo")).select(
        F.explode(F.array(F.struct((F.col("lo") + 1).alias("i"), F.lit(1).alias("d")),
                          F.struct((F.col("hi") + 1).alias("i"), F.lit(-1).alias("d"))))
        .alias("m")).select("m.i", "m.d")
    per_index = marks.groupBy("i").agg(F.sum("d").alias("d"))
    upto = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = per_index.select("i", F.sum("d").over(upto).alias("depth"))
    indexed = run_dates.select(
        "as_of", F.row_number().over(Window.orderBy("as_of")).alias("i"))
    # Index i is covered when the running depth at the last mark at or before i is positive.
    starts = covered.select(F.col("i").alias("start"), "depth",
                            F.lead("i").over(Window.orderBy("i")).alias("stop"))
    spans = starts.where(F.col("depth") > 0).select(
        F.explode(F.sequence(F.col("start"), F.col("stop") - 1)).alias("i"))
    return indexed.join(spans, "i").select("as_of")


def restate_late_runs(spark: SparkSession, data_dir: str, out_root: str | None = None
                      ) -> DataFrame:
    """Recompute the top 15 of every daily run date that missed late staged reviews,
    over the collection after the merge, and republish their snapshots."""
    root = inputs.output_root(spark, "restate_late_runs", out_root)
    valid = valid_reviews(staged_lines(spark, data_dir, root, keep_doc=False))
    run_dates = daily_run_dates(inputs.dag_runs(spark, data_dir))
    bounds = missed_run_bounds(valid, run_dates)
    if bounds is None:
        affected = run_dates.limit(0)
    else:
        # One row per affected run date: a small table, kept so that it is
        # computed once for the ranking below.
        affected = tables.write_table(affected_run_dates(bounds, run_dates), root,
                                      "affected_dates")
    collection = inputs.reviews(spark, data_dir)
    partials = stats.daily_partials(merge_into_collection(collection, valid), keep_null_key=True)
    restated = top_k_for_dates(partials, affected)
    written = tables.write_table(restated, root, "restated_top15")
    files.publish_snapshots(written.select("as_of", *TOP_COLUMNS), root, "daily_update")
    return written


def refresh_day_partials(spark: SparkSession, data_dir: str, out_root: str | None = None
                         ) -> DataFrame:
    """Bring the per-(product, review day) partials up to date after the staged
    lines are merged, recomputing only the groups the merge touched.

    The partials are what every trailing-window ranking is recombined from; kept
    current here, later restatements need not aggregate the whole collection.
    """
    root = inputs.output_root(spark, "refresh_day_partials", out_root)
    valid = valid_reviews(staged_lines(spark, data_dir, root, keep_doc=False))
    return maintained_partials(spark, inputs.reviews(spark, data_dir), valid, root)


def refresh_product_summary(spark: SparkSession, data_dir: str, out_root: str | None = None
                            ) -> DataFrame:
    """Bring the per-product summary up to date after the staged lines are merged,
    recomputing only the products whose reviews the merge touched."""
    root = inputs.output_root(spark, "refresh_product_summary", out_root)
    valid = valid_reviews(staged_lines(spark, data_dir, root, keep_doc=False))
    return refresh_table(spark, inputs.reviews(spark, data_dir), valid, root, "product_summary",
                         ["asin"], stats.product_summary)


__all__ = ["DAILY_DAG", "ingest_review_docs", "quarantine_bad_reviews",
           "review_validation_report", "infer_sparse_schema", "merge_review_docs",
           "reconcile_deliveries", "remap_game_ids", "late_arrivals", "restate_late_runs",
           "refresh_day_partials", "refresh_product_summary"]
