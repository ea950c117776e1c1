-- One row per non-null asin with its full-history statistics.
SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS avg_note, CAST(count(*) AS BIGINT) AS user_number, min(unixReviewTime) AS oldest_note, max(unixReviewTime) AS latest_note
FROM game_reviews WHERE asin IS NOT NULL GROUP BY asin
