-- All products, best mean first, unrated last, ties by key.
WITH s AS (SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS avg_note, CAST(count(*) AS BIGINT) AS user_number, min(unixReviewTime) AS oldest_note, max(unixReviewTime) AS latest_note FROM game_reviews WHERE asin IS NOT NULL GROUP BY asin)
SELECT CAST(row_number() OVER (ORDER BY avg_note DESC NULLS LAST, asin) AS BIGINT) AS position,
       asin, avg_note, user_number, oldest_note, latest_note
FROM s
