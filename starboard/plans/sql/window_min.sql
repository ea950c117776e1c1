-- Every review with its product's oldest review time.
SELECT _id, asin, min(unixReviewTime) OVER (PARTITION BY asin) AS oldest_note FROM game_reviews
