-- Each run's UTC date and the same day six calendar months earlier, clamped.
SELECT dag_id, run_id, (DATE '1970-01-01' + CAST(floor(epoch(logical_date) / 86400) AS INTEGER)) AS as_of,
       CAST((DATE '1970-01-01' + CAST(floor(epoch(logical_date) / 86400) AS INTEGER)) - INTERVAL 6 MONTH AS DATE) AS cutoff_date
FROM dag_runs
