-- The 15 full-history winners, numbered by key after the limit.
WITH s AS (SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS avg_note, CAST(count(*) AS BIGINT) AS user_number, min(unixReviewTime) AS oldest_note, max(unixReviewTime) AS latest_note FROM game_reviews WHERE asin IS NOT NULL GROUP BY asin),
t AS (SELECT * FROM s ORDER BY avg_note DESC NULLS LAST, asin LIMIT 15)
SELECT asin, avg_note, user_number, oldest_note, latest_note,
       CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS game_id
FROM t
