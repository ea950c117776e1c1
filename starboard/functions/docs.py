"""Parsing and validating staged JSON review documents.

A staged line is valid when, stripped of outer white space, it is one JSON
object with a string ``_id``, a non-empty string ``asin`` and an integer
``unixReviewTime``. Fields are read by name into the collection's types; a
value of another JSON type than declared reads as null (a string rating or time
is not coerced). The parse runs on Spark's VARIANT type, whose per-value type is
checked with ``schema_of_variant`` so that no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.schemas import REVIEW_FIELDS

# Reasons a staged line is rejected, in the order they are tested.
REASONS = ["malformed", "missing_id", "missing_asin", "missing_time"]

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TYPES = _INTEGER_TYPES + ["FLOAT", "DOUBLE"]

_STRING_FIELDS = ["_id", "reviewTime", "reviewerID", "asin", "reviewerName",
                  "reviewText", "summary", "vote"]


def strip_outer_space(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def with_single_object(df: DataFrame, doc_col: str = "doc", name: str = "__v") -> DataFrame:
    """Add ``name``: the line parsed as a VARIANT when it is exactly one JSON object.

    The parser stops after the first complete value and ignores what follows,
    so the line is parsed inside brackets, and again inside braces: a line that
    closes the brackets early does not close the braces, and the other way round,
    so both hold one value only when the line is one value with nothing after it.
    Of a repeated key the last value counts. The parse is its own projection,
    referenced several times by the next one, so the optimizer keeps it evaluated
    once per line.
    """
    # Only VARIANT parsing reads this setting, and it does so when the plan runs.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = strip_outer_space(doc_col)
    braced = F.try_parse_json(F.concat(F.lit('{"d":'), line, F.lit("}")))
    wrapped = F.when(braced.isNotNull(),
                     F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))))
    staged = df.withColumn("__items", F.try_variant_get(wrapped, "$", "array<variant>"))
    first = F.element_at(F.col("__items"), 1)
    is_object = (F.size("__items") == 1) & F.schema_of_variant(first).startswith("OBJECT")
    return staged.withColumn(name, F.when(is_object, first)).drop("__items")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _type(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def _typed(v: Column, name: str) -> Column:
    """One review field read from a parsed object, null on a JSON type mismatch."""
    kind = _type(v, name)
    if name in _STRING_FIELDS:
        return F.when(kind == "STRING", F.variant_get(v, f"$.{name}", "string"))
    if name == "overall":
        ok = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
        return F.when(ok, F.try_variant_get(v, f"$.{name}", "double"))
    if name == "unixReviewTime":
        return F.when(kind.isin(*_INTEGER_TYPES), F.variant_get(v, f"$.{name}", "bigint"))
    if name == "verified":
        return F.when(kind == "BOOLEAN", F.variant_get(v, f"$.{name}", "boolean"))
    if name == "style":
        entries = F.variant_get(v, f"$.{name}", "map<string,variant>")
        all_strings = F.forall(
            F.map_values(entries),
            lambda x: x.isNull() | F.schema_of_variant(x).isin("STRING", "VOID"))
        as_strings = F.transform_values(entries, lambda _k, x: F.variant_get(x, "$", "string"))
        return F.when(kind.startswith("OBJECT") & all_strings, as_strings)
    if name == "image":
        items = F.variant_get(v, f"$.{name}", "array<variant>")
        all_strings = F.forall(
            items, lambda x: x.isNull() | F.schema_of_variant(x).isin("STRING", "VOID"))
        return F.when(kind.startswith("ARRAY") & all_strings,
                      F.transform(items, lambda x: F.variant_get(x, "$", "string")))
    raise ValueError(f"unknown review field {name}")


def parse_docs(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add ``reason`` and the thirteen typed review fields to staged lines.

    ``reason`` is null for a valid line, else the first failing check of
    ``malformed``, ``missing_id``, ``missing_asin``, ``missing_time``. Malformed
    lines get null fields. The input columns are kept.

    The typed fields are produced by one generator over the parsed value, so a
    later filter on ``reason`` or on a field stays above it instead of being
    pushed down and re-evaluating the parse for every field it mentions.
    """
    parsed = with_single_object(docs, doc_col, "__v")
    v = F.col("__v")
    fields = F.struct(*[_typed(v, n).alias(n) for n in REVIEW_FIELDS],
                      v.isNull().alias("__malformed"))
    out = parsed.select(*docs.columns, F.inline(F.array(fields)))
    reason = (F.when(F.col("__malformed"), F.lit("malformed"))
              .when(F.col("_id").isNull(), F.lit("missing_id"))
              .when(F.col("asin").isNull() | (F.col("asin") == ""), F.lit("missing_asin"))
              .when(F.col("unixReviewTime").isNull(), F.lit("missing_time")))
    return out.withColumn("reason", reason).drop("__malformed")


def insertion_seconds(id_col: str = "_id") -> Column:
    """Epoch seconds at which a document was inserted: the first 8 hex digits of its
    identifier, null for identifiers of another form."""
    return F.when(F.col(id_col).rlike("^[0-9a-fA-F]{8}"),
                  F.conv(F.substring(id_col, 1, 8), 16, 10).cast("long"))


def json_kind(v: Column) -> Column:
    """JSON type name of a parsed value: array, boolean, number, object, string, or null."""
    kind = F.schema_of_variant(v)
    return (F.when(kind.startswith("OBJECT"), F.lit("object"))
            .when(kind.startswith("ARRAY"), F.lit("array"))
            .when(kind == "STRING", F.lit("string"))
            .when(kind == "BOOLEAN", F.lit("boolean"))
            .when(kind == "VOID", F.lit("null"))
            .when(kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL"), F.lit("number")))
