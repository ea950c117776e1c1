-- Every review with its product's review count.
SELECT _id, asin, CAST(count(*) OVER (PARTITION BY asin) AS BIGINT) AS user_number FROM game_reviews
