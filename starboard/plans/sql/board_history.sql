-- Every run date's winners classified against the board before that date's upsert.
WITH d AS (SELECT DISTINCT (DATE '1970-01-01' + CAST(floor(epoch(logical_date) / 86400) AS INTEGER)) AS as_of FROM dag_runs
           WHERE dag_id = 'daily_update_dag'),
c AS (SELECT as_of, CAST(date_diff('day', DATE '1970-01-01',
                         CAST(as_of - INTERVAL 6 MONTH AS DATE)) AS BIGINT) * 86400 AS cut FROM d),
s AS (SELECT c.as_of, g.asin,
             avg(CASE WHEN isnan(g.overall) THEN NULL ELSE g.overall END) AS avg_note,
             CAST(count(*) AS BIGINT) AS user_number,
             min(g.unixReviewTime) AS oldest_note, max(g.unixReviewTime) AS latest_note
      FROM c JOIN game_reviews g ON g.unixReviewTime > c.cut GROUP BY c.as_of, g.asin),
t AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY as_of
                                                 ORDER BY avg_note DESC NULLS LAST, asin) <= 15),
h AS (SELECT as_of, asin, avg_note, user_number, oldest_note, latest_note,
             lag(as_of) OVER w AS prev_as_of, lag(avg_note) OVER w AS prev_avg_note,
             lag(user_number) OVER w AS prev_user_number,
             lag(oldest_note) OVER w AS prev_oldest_note,
             lag(latest_note) OVER w AS prev_latest_note
      FROM t WINDOW w AS (PARTITION BY asin ORDER BY as_of))
SELECT h.as_of, h.asin,
       CASE WHEN h.prev_as_of IS NULL AND b.asin IS NULL THEN 'insert'
            WHEN h.prev_as_of IS NOT NULL
             AND h.avg_note IS NOT DISTINCT FROM h.prev_avg_note
             AND h.user_number IS NOT DISTINCT FROM h.prev_user_number
             AND h.oldest_note IS NOT DISTINCT FROM h.prev_oldest_note
             AND h.latest_note IS NOT DISTINCT FROM h.prev_latest_note THEN 'same'
            WHEN h.prev_as_of IS NULL
             AND h.avg_note IS NOT DISTINCT FROM b.avg_note
             AND h.user_number IS NOT DISTINCT FROM b.user_number
             AND h.oldest_note IS NOT DISTINCT FROM b.oldest_note
             AND h.latest_note IS NOT DISTINCT FROM b.latest_note THEN 'same'
            ELSE 'update' END AS change,
       CASE WHEN h.prev_as_of IS NOT NULL THEN h.prev_avg_note ELSE b.avg_note END
           AS old_avg_note,
       h.avg_note AS new_avg_note
FROM h LEFT JOIN board_state b ON h.asin = b.asin
