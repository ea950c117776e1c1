-- Every review with its product's mean rating.
SELECT _id, asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) OVER (PARTITION BY asin) AS avg_note FROM game_reviews
