-- The board after upserting every product's window figures of 2015-01-02.
WITH b AS (SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS avg_note, CAST(count(*) AS BIGINT) AS user_number, min(unixReviewTime) AS oldest_note, max(unixReviewTime) AS latest_note, DATE '2015-01-02' AS as_of
           FROM game_reviews WHERE unixReviewTime > 1404259200 GROUP BY asin)
SELECT asin, avg_note, user_number, oldest_note, latest_note, as_of FROM b
UNION ALL
SELECT * FROM board_state WHERE asin NOT IN (SELECT asin FROM b)
