-- The eight kept fields of every review, as loaded.
SELECT overall, reviewerID, asin, reviewerName, unixReviewTime, vote, style, image
FROM game_reviews
