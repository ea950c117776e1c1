"""starboard: product-review analytics on Spark.

Reads semi-structured game reviews, summarises them per product (mean rating,
review count, oldest and latest review time), assigns dense integer product ids,
ranks the best-rated products over a trailing window of calendar months, keeps a
leaderboard current by upsert, and validates and merges staged JSON review
documents. Every job is a DataFrame plan over Spark built-ins; I/O stays at the
edges (``starboard.sources``).

Layout:

* ``starboard.functions`` - Column helpers (dates, ratings, JSON documents).
* ``starboard.operators`` - DataFrame -> DataFrame building blocks.
* ``starboard.sources``   - scans, stages, exports and table writes.
* ``starboard.plans``     - end-to-end batch jobs.
* ``starboard.streaming`` - restartable Structured Streaming jobs.
"""

from starboard.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
