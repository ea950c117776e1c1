-- Every review's time as a timestamp (rendered in UTC).
SELECT _id, unixReviewTime, make_timestamp(unixReviewTime * 1000000) AS review_ts
FROM game_reviews
