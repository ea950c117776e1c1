-- The collection without the five excluded fields.
SELECT overall, reviewerID, asin, style, reviewerName, unixReviewTime, vote, image
FROM game_reviews
