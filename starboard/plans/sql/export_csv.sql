-- Five review fields as written and read back.
SELECT asin, reviewerID, reviewerName, overall, unixReviewTime FROM game_reviews
