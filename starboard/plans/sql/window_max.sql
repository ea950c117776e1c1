-- Every review with its product's latest review time.
SELECT _id, asin, max(unixReviewTime) OVER (PARTITION BY asin) AS latest_note FROM game_reviews
