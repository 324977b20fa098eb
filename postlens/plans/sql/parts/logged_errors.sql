-- The distinct cases of the prediction log with their errors.
WITH cases AS (
    SELECT DISTINCT *, round_even(exp(log_prediction) - 1, 0) AS predicted
    FROM prediction_log
    WHERE isfinite(log_prediction) AND isfinite(exp(log_prediction))
)
FROM {{parts/errors}}
