-- Per product and star value, the number of reviews.
SELECT asin,
       CAST(CASE WHEN overall IS NULL OR isnan(overall) THEN NULL
                 WHEN overall IN (1, 2, 3, 4, 5) THEN overall ELSE 0 END AS INTEGER) AS stars,
       CAST(count(*) AS BIGINT) AS reviews
FROM game_reviews WHERE asin IS NOT NULL GROUP BY ALL
