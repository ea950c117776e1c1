-- Per product: the key and mean rating under the warehouse names.
SELECT asin AS game_id, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS avg_note
FROM game_reviews WHERE asin IS NOT NULL GROUP BY asin
