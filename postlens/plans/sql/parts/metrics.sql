-- The quality metrics for each subject of measured.
SELECT subject, count(*) AS n_cases, avg(absolute_error) AS mae, avg(residual ^ 2) AS mse, sqrt(mse) AS rmse,
    CASE
        WHEN n_cases = 1 THEN NULL
        WHEN min(actual) = max(actual) THEN (mse = 0)::DOUBLE
        ELSE 1 - mse / var_pop(actual)
    END AS r2,
    avg(percentage_error) AS mape, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted,
    stddev_samp(actual) AS std_actual, stddev_samp(predicted) AS std_predicted,
    100 * mae / nullif(mean_actual, 0) AS mae_percent, 100 * rmse / nullif(mean_actual, 0) AS rmse_percent,
    avg(residual) AS mean_residual, stddev_samp(residual) AS std_residual,
    100 * count(*) FILTER (percentage_error <= 5) / n_cases AS within_5,
    100 * count(*) FILTER (percentage_error <= 10) / n_cases AS within_10,
    100 * count(*) FILTER (percentage_error <= 15) / n_cases AS within_15
FROM measured
GROUP BY subject
