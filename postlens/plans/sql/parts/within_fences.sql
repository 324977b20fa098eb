-- The rows of paid whose mean_salary is no outlier by the interquartile rule.
WITH quartiles AS (
    SELECT quantile_cont(mean_salary, 0.25) AS q1, quantile_cont(mean_salary, 0.75) AS q3
    FROM paid
    WHERE isfinite(mean_salary)
)
SELECT paid.* FROM paid JOIN quartiles ON mean_salary BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
