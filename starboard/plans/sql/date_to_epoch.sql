-- Each run's cutoff date and the epoch seconds of its UTC midnight.
WITH c AS (SELECT dag_id, run_id, CAST((DATE '1970-01-01' + CAST(floor(epoch(logical_date) / 86400) AS INTEGER)) - INTERVAL 6 MONTH AS DATE) AS cutoff_date
           FROM dag_runs)
SELECT dag_id, run_id, cutoff_date,
       CAST(date_diff('day', DATE '1970-01-01', cutoff_date) AS BIGINT) * 86400 AS cutoff_epoch
FROM c
