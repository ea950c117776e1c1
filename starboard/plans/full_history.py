"""Jobs over the whole review history.

The full load computes, once per product, the mean rating, review count and
oldest and latest review time (one ``groupBy``: partial aggregation before the
shuffle, so a product holding a third of all rows costs the same as any other),
numbers the products 1..N in key order (a range-partitioned numbering, never a
one-task window), and writes one warehouse row per review. The per-review rows
carry nothing but product figures, so they are generated back out of the
summary instead of joining the summary to the reviews again: each product is
cut into chunks of at most ``ROWS_PER_CHUNK`` rows, the chunks are spread over
the cluster by a shuffle of one small row per chunk, and every task expands its
chunks. A hot product is thereby written by many tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starboard.functions.dates import (
    DEFAULT_AS_OF, cutoff_epoch_value, epoch_to_iso, epoch_to_timestamp,
)
from starboard.functions.ratings import clean_rating
from starboard.operators import duplicates, sketches, stats
from starboard.operators.projection import (
    cast_long, conform, project_alias, project_exclude, project_keep as keep_columns,
    require_not_null,
)
from starboard.operators.ranking import (
    DEFAULT_K, best_first, dense_ids, positions_best_first, sequential_positions,
    top_k as take_top_k, with_dense_ids,
)
from starboard.plans import inputs
from starboard.schemas import (
    RAW_FIELDS, RAW_SCHEMA, REVIEW_FIELDS, STAGED_CSV_FIELDS, STAT_FIELDS, WAREHOUSE_FIELDS,
    WAREHOUSE_SCHEMA,
)
from starboard.session import shuffle_partitions
from starboard.sources import files, tables
from starboard.sources.collection import read_reviews, scan_collection as scan, table_file

#: Largest number of warehouse rows one task generates for one product.
ROWS_PER_CHUNK = 1 << 18

#: Name of the warehouse table the full load replaces.
WAREHOUSE_TABLE = "video_games"


# ---------------------------------------------------------------- building blocks

def summary_with_ids(reviews: DataFrame) -> DataFrame:
    """One row per non-null asin: asin, game_id and the four statistics."""
    summary = stats.product_summary(reviews)
    return with_dense_ids(summary).select("asin", "game_id", *STAT_FIELDS)


def expand_to_reviews(per_product: DataFrame, columns: list[str],
                      count_col: str = "user_number", chunk_rows: int = ROWS_PER_CHUNK
                      ) -> DataFrame:
    """Repeat each product row ``count_col`` times, spread over many tasks.

    A product is cut into chunks of at most ``chunk_rows`` rows; the chunk rows
    (one per chunk, a small table) are hash-partitioned on (product, chunk) into
    a fixed number of partitions, which adaptive execution does not coalesce, and
    each chunk is then expanded where it lands.
    """
    spark = per_product.sparkSession
    n = shuffle_partitions(spark)
    count = F.col(count_col).cast("long")
    chunks = per_product.select(
        *columns, count.alias("__n"),
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.floor((count - 1) / chunk_rows).cast("long"))).alias("__chunk"))
    sized = chunks.withColumn(
        "__rows", F.least(F.lit(chunk_rows).cast("long"), F.col("__n") - F.col("__chunk") * chunk_rows))
    spread = sized.repartition(max(n, 1), *columns[:1], "__chunk")
    return (spread.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("__rows")))
                          .alias("__i"))
            .drop("__i"))


def first_load_rows(reviews: DataFrame) -> DataFrame:
    """The full load's rows: one per review, the warehouse columns bound by name.

    Fails the job on a review with a null asin or null review time.
    """
    checked = require_not_null(project_exclude(reviews), ["asin", "unixReviewTime"],
                               "full load")
    per_product = summary_with_ids(checked)
    return expand_to_reviews(per_product, WAREHOUSE_FIELDS)


def publish_full_load(rows: DataFrame, root: str, as_of: str) -> str:
    """Export the full load as header CSV under ``first_load/<as_of>/<cutoff>.0.csv``."""
    return files.publish_snapshot(rows.select(*STAGED_CSV_FIELDS), root, "first_load", as_of,
                                  cutoff_epoch_value(as_of), small=False)


# ---------------------------------------------------------------- pipelines

def first_load(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
               out_root: str | None = None) -> DataFrame:
    """Full load: replace ``video_games`` with one row per review and export it as CSV.

    The table is replaced only after every row passed the schema checks; on a
    failure the previous version stays current. Returns the table as loaded.
    """
    root = inputs.output_root(spark, "first_load", out_root)
    rows = first_load_rows(inputs.reviews(spark, data_dir))
    table = tables.load_truncate(conform(rows), root, WAREHOUSE_TABLE)
    publish_full_load(table, root, as_of)
    return table


def load_source_to_table(spark: SparkSession, location: str, root: str, fmt: str = "parquet",
                         options: dict | None = None, table_name: str = "datalake.video_games"
                         ) -> DataFrame:
    """Full load of reviews in any format that Spark reads into a table queried by name.

    The rows are written under ``root`` first; the name moves to them only once they have
    passed every check, so a failed load leaves the table as it was. Without the table it is
    created, with its database. Returns the table.
    """
    rows = first_load_rows(read_reviews(spark, location, fmt, options))
    tables.load_truncate(conform(rows), root, WAREHOUSE_TABLE)
    path = tables.current_version(spark, root, WAREHOUSE_TABLE)
    name = [f"`{part}`" for part in table_name.split(".")]
    if len(name) > 1:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {'.'.join(name[:-1])}")
    if spark.catalog.tableExists(table_name):
        spark.sql(f"ALTER TABLE {'.'.join(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table_name)
    else:
        spark.catalog.createTable(table_name, path=path, source="parquet", schema=WAREHOUSE_SCHEMA)
    return spark.table(table_name)


def load_export_to_table(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         table_name: str = "datalake.video_games") -> DataFrame:
    """Export the collection as JSON lines, null fields left out, and load the export into
    the named table."""
    root = inputs.output_root(spark, "load_export_to_table", out_root)
    export = f"{root}/export-{uuid.uuid4().hex[:12]}"
    inputs.reviews(spark, data_dir).write.json(export)
    return load_source_to_table(spark, export, root, "json", {"mode": "FAILFAST"}, table_name)


def load_staged_csv(spark: SparkSession, data_dir: str, out_root: str | None = None
                    ) -> DataFrame:
    """Full load through a staged CSV: export in staging column order, load back by name."""
    root = inputs.output_root(spark, "load_staged_csv", out_root)
    rows = first_load_rows(inputs.reviews(spark, data_dir))
    stage = f"{root}/stage/full_load.csv"
    files.write_csv(rows.select(*STAGED_CSV_FIELDS), stage)
    loaded = files.read_csv_typed(spark, stage, WAREHOUSE_SCHEMA)
    return tables.load_truncate(conform(loaded), root, WAREHOUSE_TABLE)


def scan_csv_typed(spark: SparkSession, data_dir: str, out_root: str | None = None
                   ) -> DataFrame:
    """Read a staged full-load CSV against the warehouse schema, bound by header name."""
    root = inputs.output_root(spark, "scan_csv_typed", out_root)
    rows = first_load_rows(inputs.reviews(spark, data_dir))
    stage = f"{root}/stage/full_load.csv"
    files.write_csv(rows.select(*STAGED_CSV_FIELDS), stage)
    return files.read_csv_typed(spark, stage, WAREHOUSE_SCHEMA)


def load_truncate(spark: SparkSession, data_dir: str, out_root: str | None = None,
                  allow_empty: bool = False) -> DataFrame:
    """Replace (or create) ``video_games`` with the full load, only if it passes the schema."""
    root = inputs.output_root(spark, "load_truncate", out_root)
    rows = first_load_rows(inputs.reviews(spark, data_dir))
    return tables.load_truncate(conform(rows), root, WAREHOUSE_TABLE, allow_empty=allow_empty)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full load selected and cast by name to the warehouse schema; nulls in
    required columns fail the job."""
    return conform(first_load_rows(inputs.reviews(spark, data_dir)))


def project_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its product's figures attached, narrowed to the warehouse
    columns by name (an unknown name is an error)."""
    reviews = inputs.reviews(spark, data_dir).select("asin", "overall", "unixReviewTime")
    # Reviews without an asin are numbered last, so that they shift no product's id.
    numbered = sequential_positions(stats.group_stats(reviews, keep_null_key=True),
                                    [F.asc_nulls_last("asin")], "game_id")
    figures = numbered.select(F.col("asin").alias("__key"), *STAT_FIELDS,
                              F.when(F.col("asin").isNotNull(), F.col("game_id")).alias("game_id"))
    attached = reviews.join(figures, reviews["asin"].eqNullSafe(figures["__key"]))
    return keep_columns(attached, WAREHOUSE_FIELDS)


def project_exclude_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection without the five excluded fields, stored order kept."""
    return project_exclude(inputs.reviews(spark, data_dir))


def project_alias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the key and mean rating under the warehouse names, before coding."""
    summary = stats.product_summary(inputs.reviews(spark, data_dir))
    return project_alias(summary.withColumnRenamed("avg_note", "average_overall"),
                         {"game_id": "asin", "avg_note": "average_overall"}
                         ).select("game_id", "avg_note")


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: review count and review times as 64-bit integers, nulls kept."""
    summary = stats.product_summary(inputs.reviews(spark, data_dir))
    return cast_long(summary, ["user_number", "oldest_note", "latest_note"]).select(
        "asin", "user_number", "oldest_note", "latest_note")


def scan_collection(spark: SparkSession, data_dir: str, as_of: str | None = None
                    ) -> DataFrame:
    """The collection with the declared schema and the default projection; with
    ``as_of``, only reviews in its trailing window."""
    from starboard.sources.collection import trailing_window_filter
    where = trailing_window_filter(as_of) if as_of else None
    return scan(spark, table_file(data_dir, "game_reviews"), where=where)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product with its full-history statistics."""
    return stats.product_summary(inputs.reviews(spark, data_dir))


def product_summary_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct rows of the full load, with the product key."""
    return summary_with_ids(inputs.reviews(spark, data_dir))


def dense_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product key with its 1-based rank in binary string order."""
    return dense_ids(inputs.reviews(spark, data_dir))


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products with position 1..N: best mean first, unrated last, ties by key."""
    summary = stats.product_summary(inputs.reviews(spark, data_dir))
    return positions_best_first(summary).select("position", "asin", *STAT_FIELDS)


def top_k(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k best-rated products over the whole history, with positions 1..k."""
    summary = stats.product_summary(inputs.reviews(spark, data_dir))
    best = take_top_k(summary, k)
    # At most k rows: the unpartitioned numbering window is bounded.
    return best.select(F.row_number().over(Window.orderBy(*best_first())).cast("long")
                       .alias("position"), "asin", *STAT_FIELDS)


def dense_id_top_k(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k full-history winners, numbered 1..k by key after the limit."""
    summary = stats.product_summary(inputs.reviews(spark, data_dir))
    best = take_top_k(summary, k)
    return best.select("asin", *STAT_FIELDS,
                       F.dense_rank().over(Window.orderBy("asin")).cast("long").alias("game_id"))


def window_stat(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Every review with one statistic of its product (``column`` of the four)."""
    reviews = inputs.reviews(spark, data_dir).select("_id", "asin", "overall", "unixReviewTime")
    return stats.attach_product_stats(reviews, [column]).select("_id", "asin", column)


def window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its product's mean rating."""
    return window_stat(spark, data_dir, "avg_note")


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its product's review count."""
    return window_stat(spark, data_dir, "user_number")


def window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its product's latest review time."""
    return window_stat(spark, data_dir, "latest_note")


def window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its product's oldest review time."""
    return window_stat(spark, data_dir, "oldest_note")


def epoch_to_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review's epoch-seconds time as a timestamp."""
    return inputs.reviews(spark, data_dir).select(
        "_id", "unixReviewTime", epoch_to_timestamp("unixReviewTime").alias("review_ts"))


def epoch_to_iso_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: oldest and latest review time as epoch seconds and ISO-8601 text."""
    summary = stats.product_summary(inputs.reviews(spark, data_dir))
    return summary.select("asin", "oldest_note", "latest_note",
                          epoch_to_iso("oldest_note").alias("oldest_note_date"),
                          epoch_to_iso("latest_note").alias("latest_note_date"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review per product: best rating first (missing last), newest first
    (missing last), then smallest ``_id``."""
    reviews = inputs.reviews(spark, data_dir).where(F.col("asin").isNotNull())
    rating = clean_rating("overall")
    # The smallest key wins: flags put missing values after present ones, and
    # negated values turn "descending" into "ascending".
    order = F.struct(rating.isNull(), -rating, F.col("unixReviewTime").isNull(),
                     -F.col("unixReviewTime"), F.col("_id").alias("_id"))
    # Winners are found among narrow rows; only theirs are fetched whole.
    first = reviews.groupBy("asin").agg(F.min(order)["_id"].alias("__first"))
    found = reviews.join(first.select(F.col("__first").alias("_id")), "_id", "left_semi")
    others = [c for c in REVIEW_FIELDS if c != "asin"]
    best = found.groupBy("asin").agg(F.min_by(F.struct(*others), order).alias("__row"))
    return best.select(*[F.col("asin") if c == "asin" else F.col("__row")[c].alias(c)
                         for c in REVIEW_FIELDS])


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of reviews equal in every field but ``_id``."""
    return duplicates.duplicate_groups(inputs.reviews(spark, data_dir))


def duplicate_review_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review that repeats another field for field: its group's smallest
    ``_id``, its own ``_id`` and the group size, one row per copy."""
    return duplicates.duplicate_members(inputs.reviews(spark, data_dir))


def distinct_reviewers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: reviews, distinct reviewers and reviews without a reviewer."""
    return stats.distinct_reviewers(inputs.reviews(spark, data_dir)).select(
        "asin", "reviews", "reviewers", "unnamed")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and star value, the number of reviews."""
    return stats.rating_histogram(inputs.reviews(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the number of distinct reviewers estimated by HyperLogLog++."""
    return sketches.approx_distinct_reviewers(inputs.reviews(spark, data_dir))


def approx_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated product, an approximate median rating."""
    return sketches.approx_rating_median(inputs.reviews(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products holding about 1% or more of all reviews, with their counts."""
    return sketches.top_products_by_count(inputs.reviews(spark, data_dir))


def daily_product_partials(spark: SparkSession, data_dir: str, out_root: str | None = None
                           ) -> DataFrame:
    """Write per-(product, review day) partial statistics as a table; return it."""
    root = inputs.output_root(spark, "daily_product_partials", out_root)
    partials = stats.daily_partials(inputs.reviews(spark, data_dir))
    return tables.write_table(partials, root, "daily_partials")


def export_csv(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write five review fields as header CSV and return them read back by name."""
    root = inputs.output_root(spark, "export_csv", out_root)
    reviews = inputs.reviews(spark, data_dir)
    return files.export_csv(reviews, f"{root}/export/reviews.csv",
                            ["asin", "reviewerID", "reviewerName", "overall", "unixReviewTime"])


def _raw_rows(spark: SparkSession, data_dir: str, reviews: DataFrame | None = None) -> DataFrame:
    return project_exclude(inputs.reviews(spark, data_dir) if reviews is None else reviews).select(*RAW_FIELDS)


def stage_json(spark: SparkSession, data_dir: str, logical_date: str = DEFAULT_AS_OF,
               out_root: str | None = None) -> DataFrame:
    """Stage the projected reviews as JSON lines named after the run; read them back."""
    root = inputs.output_root(spark, "stage_json", out_root)
    return files.stage_json(_raw_rows(spark, data_dir), f"{root}/stage", logical_date,
                            RAW_SCHEMA)


def load_with_count(spark: SparkSession, data_dir: str, out_root: str | None = None
                    ) -> DataFrame:
    """Load the projected reviews into ``reviews_raw``; report rows loaded of offered."""
    root = inputs.output_root(spark, "load_with_count", out_root)
    return tables.load_with_count(_raw_rows(spark, data_dir), root, "reviews_raw")


def raw_load(spark: SparkSession, data_dir: str, logical_date: str = DEFAULT_AS_OF,
             out_root: str | None = None, reviews: DataFrame | None = None) -> DataFrame:
    """Raw load: stage the projected reviews as JSON, load the staged lines into
    ``reviews_raw`` checking rows loaded against rows offered; return the table.

    ``reviews`` is the collection read from elsewhere (``read_reviews`` takes any format);
    without it that of ``data_dir`` is loaded.
    """
    root = inputs.output_root(spark, "raw_load", out_root)
    offered = Observation("offered_raw")
    rows = _raw_rows(spark, data_dir, reviews).observe(offered, F.count(F.lit(1)).alias("rows"))
    staged = files.stage_json(rows, f"{root}/stage", logical_date, RAW_SCHEMA)
    tables.load_with_count(staged, root, "reviews_raw", offered=int(offered.get["rows"]))
    return tables.read_table(spark, root, "reviews_raw", RAW_SCHEMA)
