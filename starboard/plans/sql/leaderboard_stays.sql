-- Every unbroken series of run dates that a product spent in the daily top 15.
WITH d AS (SELECT DISTINCT CAST(floor(epoch(logical_date) / 86400) AS BIGINT) AS day FROM dag_runs
           WHERE dag_id = 'daily_update_dag'),
r AS (SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS as_of, day * 86400 AS midnight,
             row_number() OVER (ORDER BY day) AS i FROM d),
c AS (SELECT *, lead(as_of) OVER (ORDER BY i) AS next,
             CAST(date_diff('day', DATE '1970-01-01', CAST(as_of - INTERVAL 6 MONTH AS DATE)) AS BIGINT)
             * 86400 AS cut FROM r),
g AS (SELECT asin, unixReviewTime AS t, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS rating,
             CAST('0x' || substr(_id, 1, 8) AS BIGINT) AS inserted FROM game_reviews),
s AS (SELECT c.i, c.as_of, c.next, g.asin, avg(g.rating) AS mean
      FROM c JOIN g ON g.t > c.cut AND g.inserted < c.midnight GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY i ORDER BY mean DESC NULLS LAST, asin) AS place
      FROM s QUALIFY place <= 15),
n AS (SELECT *, i - row_number() OVER (PARTITION BY asin ORDER BY i) AS series FROM b)
SELECT asin, min(as_of) AS entered, max(as_of) AS last_seen, arg_max_null(next, i) AS left_on,
       CAST(count(*) AS BIGINT) AS run_dates, CAST(min(place) AS INTEGER) AS best_rank
FROM n GROUP BY asin, series
