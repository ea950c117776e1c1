"""Declared schemas of the review collection, the staged documents, the
warehouse table and the leaderboard.

Documents in the collection are sparse: any field but ``_id`` may be absent, so
every field is nullable and the schema is always declared, never inferred.
"""

from pyspark.sql import types as T

# The review document, fields in stored order.
REVIEW_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("style", T.MapType(T.StringType(), T.StringType())),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("vote", T.StringType()),
    T.StructField("image", T.ArrayType(T.StringType())),
])
REVIEW_FIELDS = [f.name for f in REVIEW_SCHEMA.fields]

# Fields the loads never copy out of the collection.
EXCLUDED_FIELDS = ["_id", "summary", "verified", "reviewText", "reviewTime"]

# The eight fields a raw load copies, in the order the staged records carry them.
RAW_FIELDS = ["overall", "reviewerID", "asin", "reviewerName", "unixReviewTime",
              "vote", "style", "image"]
RAW_SCHEMA = T.StructType([REVIEW_SCHEMA[name] for name in RAW_FIELDS])

# Staged JSON lines as daily runs leave them.
REVIEW_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_seq", T.LongType()),
    T.StructField("batch_name", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

# Warehouse table video_games: (name, type, required).
WAREHOUSE_COLUMNS = [
    ("game_id", T.LongType(), True),
    ("avg_note", T.DoubleType(), False),
    ("user_number", T.LongType(), False),
    ("oldest_note", T.LongType(), True),
    ("latest_note", T.LongType(), False),
]
WAREHOUSE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in WAREHOUSE_COLUMNS])
WAREHOUSE_FIELDS = [n for n, _, _ in WAREHOUSE_COLUMNS]
WAREHOUSE_REQUIRED = [n for n, _, required in WAREHOUSE_COLUMNS if required]

# Column order of the staged CSV export of the full load (times last, latest first).
STAGED_CSV_FIELDS = ["game_id", "avg_note", "user_number", "latest_note", "oldest_note"]

# The product leaderboard, keyed on asin.
BOARD_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("avg_note", T.DoubleType()),
    T.StructField("user_number", T.LongType()),
    T.StructField("oldest_note", T.LongType()),
    T.StructField("latest_note", T.LongType()),
    T.StructField("as_of", T.DateType()),
])
BOARD_FIELDS = [f.name for f in BOARD_SCHEMA.fields]

# Per-product statistics names.
STAT_FIELDS = ["avg_note", "user_number", "oldest_note", "latest_note"]

# A published top-15 result, worst first.
TOP_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("avg_note", T.DoubleType()),
    T.StructField("user_number", T.LongType()),
    T.StructField("oldest_note", T.LongType()),
    T.StructField("latest_note", T.LongType()),
])
TOP_FIELDS = [f.name for f in TOP_SCHEMA.fields]

# Top-15 results of many run dates, with the product key.
DATED_TOP_SCHEMA = T.StructType(
    [T.StructField("as_of", T.DateType())] + TOP_SCHEMA.fields[:2]
    + [T.StructField("asin", T.StringType())] + TOP_SCHEMA.fields[2:])
