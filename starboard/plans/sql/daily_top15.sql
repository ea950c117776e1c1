-- The 15 best products after the cutoff of 2015-01-02 (1404259200), worst first.
WITH s AS (SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS avg_note, CAST(count(*) AS BIGINT) AS user_number, min(unixReviewTime) AS oldest_note, max(unixReviewTime) AS latest_note FROM game_reviews
           WHERE unixReviewTime > 1404259200 GROUP BY asin),
t AS (SELECT * FROM s ORDER BY avg_note DESC NULLS LAST, asin LIMIT 15),
i AS (SELECT *, CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS game_id FROM t),
p AS (SELECT *, CAST(row_number() OVER (ORDER BY avg_note ASC NULLS LAST, game_id) AS INTEGER)
                AS position FROM i)
SELECT position, game_id, avg_note, user_number, oldest_note, latest_note FROM p
