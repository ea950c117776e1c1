-- Per product and review day (date of time - 1 s), partial statistics.
SELECT asin,
       DATE '1970-01-01' + CAST(floor((unixReviewTime - 1) / 86400) AS INTEGER) AS review_day,
       sum(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS rating_sum, CAST(count(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS BIGINT) AS rated,
       CAST(count(*) AS BIGINT) AS reviews,
       min(unixReviewTime) AS min_time, max(unixReviewTime) AS max_time
FROM game_reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL GROUP BY ALL
