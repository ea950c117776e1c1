-- The top 15 of every daily run date.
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
i AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY as_of ORDER BY asin) AS BIGINT) AS game_id
      FROM t),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY as_of ORDER BY avg_note ASC NULLS LAST,
                                        game_id) AS INTEGER) AS position FROM i)
SELECT as_of, position, game_id, asin, avg_note, user_number, oldest_note, latest_note FROM p
