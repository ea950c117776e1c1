-- Every distinct asin with its rank in binary string order.
SELECT asin, CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS game_id
FROM (SELECT DISTINCT asin FROM game_reviews WHERE asin IS NOT NULL)
