"""Broadcasting only what is known to be small.

A side is broadcast only when an upper bound on its rows, known before the
join runs (days in a calendar span, partitions of a shuffle), is within
``MAX_BROADCAST_ROWS``. Beyond it the join is left to Spark, which shuffles both
sides or, with adaptive execution, broadcasts after measuring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows a side may have to be broadcast by hint.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int, limit: int = MAX_BROADCAST_ROWS
                         ) -> DataFrame:
    """``df`` hinted for broadcast when at most ``max_rows`` rows is within ``limit``."""
    return F.broadcast(df) if max_rows <= limit else df
