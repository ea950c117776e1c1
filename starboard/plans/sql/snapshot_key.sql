-- Each run's snapshot name and path.
WITH c AS (SELECT dag_id, run_id, (DATE '1970-01-01' + CAST(floor(epoch(logical_date) / 86400) AS INTEGER)) AS as_of,
                  CAST((DATE '1970-01-01' + CAST(floor(epoch(logical_date) / 86400) AS INTEGER)) - INTERVAL 6 MONTH AS DATE) AS cutoff_date FROM dag_runs),
e AS (SELECT *, CAST(date_diff('day', DATE '1970-01-01', cutoff_date) AS BIGINT) * 86400 AS cut
      FROM c)
SELECT dag_id, run_id, CAST(cut AS VARCHAR) || '.0.csv' AS snapshot_name,
       CASE dag_id WHEN 'first_load_dag' THEN 'first_load'
                   WHEN 'daily_update_dag' THEN 'daily_update' ELSE dag_id END
       || '/' || strftime(as_of, '%Y-%m-%d') || '/' || CAST(cut AS VARCHAR) || '.0.csv'
       AS snapshot_path
FROM e
