-- The rows of cases that have a finite actual and predicted, with their errors.
SELECT *, actual - predicted AS residual, abs(residual) AS absolute_error,
    abs(residual / nullif(actual, 0)) * 100 AS percentage_error
FROM cases
WHERE isfinite(actual) AND isfinite(predicted)
