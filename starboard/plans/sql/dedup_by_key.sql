-- Per product, its first review by rating desc, time desc (missing last), then _id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY CASE WHEN isnan(overall) THEN NULL ELSE overall END DESC NULLS LAST,
                                unixReviewTime DESC NULLS LAST, _id) AS rn
  FROM game_reviews WHERE asin IS NOT NULL)
WHERE rn = 1
