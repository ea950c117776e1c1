-- Per product: review count and review times as BIGINT.
SELECT asin, CAST(count(*) AS BIGINT) AS user_number,
       CAST(min(unixReviewTime) AS BIGINT) AS oldest_note,
       CAST(max(unixReviewTime) AS BIGINT) AS latest_note
FROM game_reviews WHERE asin IS NOT NULL GROUP BY asin
