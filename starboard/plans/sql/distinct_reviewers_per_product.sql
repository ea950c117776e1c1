-- Per product: reviews, distinct reviewers, reviews without one.
SELECT asin, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(DISTINCT reviewerID) AS BIGINT) AS reviewers,
       CAST(count(*) FILTER (WHERE reviewerID IS NULL) AS BIGINT) AS unnamed
FROM game_reviews WHERE asin IS NOT NULL GROUP BY asin
