-- The sixteen metrics of each run.
WITH measured AS (SELECT run_name AS subject, * FROM {{prediction_errors}})
SELECT * RENAME (subject AS run_name) FROM {{parts/metrics}}
