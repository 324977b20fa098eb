-- The runs, ranked on the cases that all of them scored.
WITH errors AS {{prediction_errors}}, measured AS (
    SELECT run_name AS subject, *
    FROM errors
    QUALIFY count(*) OVER (PARTITION BY case_id) = (SELECT count(DISTINCT run_name) FROM errors)
)
SELECT subject AS run_name, n_cases AS n_shared, mae, rmse, r2, mape,
    row_number() OVER (ORDER BY rmse, subject)::INTEGER AS run_rank, run_rank = 1 AS is_best
FROM {{parts/metrics}}
