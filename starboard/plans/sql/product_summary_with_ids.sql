-- The distinct rows of the full load, with the product key.
WITH s AS (SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS avg_note, CAST(count(*) AS BIGINT) AS user_number, min(unixReviewTime) AS oldest_note, max(unixReviewTime) AS latest_note FROM game_reviews WHERE asin IS NOT NULL GROUP BY asin)
SELECT asin, CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS game_id,
       avg_note, user_number, oldest_note, latest_note
FROM s
