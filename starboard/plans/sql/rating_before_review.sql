-- Each review with the number and mean rating of its product's reviews on earlier days.
WITH rated AS (
    SELECT _id, asin, floor(unixReviewTime / 86400.0)::BIGINT AS day,
           CASE WHEN isfinite(overall) THEN overall END AS rating
    FROM game_reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL)
SELECT _id, asin, avg(rating) OVER earlier AS note_before, count(*) OVER earlier AS reviews_before
FROM rated
WINDOW earlier AS (PARTITION BY asin ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
