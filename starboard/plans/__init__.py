"""End-to-end batch jobs, each a function of ``(spark, data_dir, ...)``.

* ``full_history`` - the full load and everything computed over all reviews.
* ``daily``        - trailing-window rankings and the product leaderboard.
* ``calendar``     - cutoffs and snapshot keys of the run calendar.
* ``staged``       - staged JSON documents: validation, merge, late arrivals.
"""
