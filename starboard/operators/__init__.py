"""DataFrame -> DataFrame building blocks: statistics, ranking, projections,
upserts, duplicates and sketches."""
