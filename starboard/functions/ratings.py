"""Rating helpers.

A NaN rating means "missing": it is turned into null before averaging, since a
NaN poisons ``avg`` and sorts above every number in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_rating(c="overall") -> Column:
    """The rating with NaN turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def stars(c="overall") -> Column:
    """Whole star value 1..5; null for a missing rating; 0 for any other value."""
    r = clean_rating(c)
    return (F.when(r.isNull(), F.lit(None).cast("int"))
            .when(r.isin(1.0, 2.0, 3.0, 4.0, 5.0), r.cast("int"))
            .otherwise(F.lit(0)))
