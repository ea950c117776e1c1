"""Projections and schema enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.schemas import EXCLUDED_FIELDS, WAREHOUSE_COLUMNS


class SchemaViolation(ValueError):
    """A frame does not have the columns a step was asked to keep."""


def project_exclude(df: DataFrame, names: list[str] = EXCLUDED_FIELDS) -> DataFrame:
    """Drop the listed fields, keep every other one in stored order; absent names are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def project_keep(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep exactly ``names`` in that order; an unknown name is an error, never skipped."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise SchemaViolation(f"columns not found: {missing}; frame has {df.columns}")
    return df.select(*names)


def project_alias(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Copy columns under new names: ``{new: old}``; the copies replace nothing else."""
    return df.withColumns({new: F.col(old) for new, old in renames.items()})


def cast_long(df: DataFrame, names: list[str]) -> DataFrame:
    """Cast the named columns to 64-bit integers; nulls pass through."""
    return df.withColumns({n: F.col(n).cast("long") for n in names})


def require_not_null(df: DataFrame, names: list[str], what: str = "row") -> DataFrame:
    """Fail the job when a named column holds a null.

    Each named column is replaced by itself guarded with ``raise_error``. A
    separate filter would not do: a later ``IS NOT NULL`` test on the same
    column may be evaluated first and drop the row before the check sees it,
    whereas any later use of the guarded value evaluates the guard. The columns
    must be used downstream (they are keys, times or output columns here), or
    column pruning removes the guard with them.
    """
    return df.withColumns({
        n: F.when(F.col(n).isNull(),
                  F.raise_error(F.lit(f"{what}: required column {n} is null")))
        .otherwise(F.col(n))
        for n in names})


def conform(df: DataFrame, columns=WAREHOUSE_COLUMNS) -> DataFrame:
    """Select and cast by name to the declared columns; reject nulls in required ones."""
    names = [n for n, _, _ in columns]
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise SchemaViolation(f"columns not found: {missing}; frame has {df.columns}")
    typed = df.select(*[F.col(n).cast(t).alias(n) for n, t, _ in columns])
    return require_not_null(typed, [n for n, _, req in columns if req], "schema")
