-- Each run's errors day by day.
WITH measured AS (SELECT {run_name: run_name, score_day: scored_at::DATE} AS subject, * FROM {{parts/logged_errors}})
SELECT subject.*, n_cases, mae, rmse, mape, mean_residual, within_10 FROM {{parts/metrics}}
