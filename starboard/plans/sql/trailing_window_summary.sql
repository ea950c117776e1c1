-- Window statistics of every product reviewed after the cutoff of 2015-01-02.
SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS avg_note, CAST(count(*) AS BIGINT) AS user_number, min(unixReviewTime) AS oldest_note, max(unixReviewTime) AS latest_note FROM game_reviews WHERE asin IS NOT NULL AND unixReviewTime > 1404259200 GROUP BY asin
