-- One warehouse row per review: its product's id and statistics.
WITH s AS (SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS avg_note, CAST(count(*) AS BIGINT) AS user_number, min(unixReviewTime) AS oldest_note, max(unixReviewTime) AS latest_note FROM game_reviews GROUP BY asin),
ids AS (SELECT *, CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS game_id FROM s)
SELECT ids.game_id, ids.avg_note, ids.user_number, ids.oldest_note, ids.latest_note
FROM game_reviews g JOIN ids ON g.asin = ids.asin
