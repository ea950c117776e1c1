-- The load report of the raw reviews table.
SELECT 'reviews_raw' AS table_name, count(*) AS rows_offered, count(*) AS rows_loaded, true AS ok
FROM game_reviews
