-- The winners of 2015-01-02 classified against the board.
WITH s AS (SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS avg_note, CAST(count(*) AS BIGINT) AS user_number, min(unixReviewTime) AS oldest_note, max(unixReviewTime) AS latest_note FROM game_reviews
           WHERE unixReviewTime > 1404259200 GROUP BY asin),
t AS (SELECT * FROM s ORDER BY avg_note DESC NULLS LAST, asin LIMIT 15),
i AS (SELECT *, CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS game_id FROM t),
p AS (SELECT *, CAST(row_number() OVER (ORDER BY avg_note ASC NULLS LAST, game_id) AS INTEGER)
                AS position FROM i)
SELECT p.asin,
       CASE WHEN b.asin IS NULL THEN 'insert'
            WHEN p.avg_note IS NOT DISTINCT FROM b.avg_note
             AND p.user_number IS NOT DISTINCT FROM b.user_number
             AND p.oldest_note IS NOT DISTINCT FROM b.oldest_note
             AND p.latest_note IS NOT DISTINCT FROM b.latest_note THEN 'same'
            ELSE 'update' END AS change,
       b.avg_note AS old_avg_note, p.avg_note AS new_avg_note
FROM p LEFT JOIN board_state b ON p.asin = b.asin
