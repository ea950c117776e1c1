-- The collection with the default projection.
SELECT overall, reviewerID, asin, reviewerName, unixReviewTime, vote, style, image
FROM game_reviews
