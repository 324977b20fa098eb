-- Moments, quartiles and whiskers of each numeric column.
WITH boxed AS (
    SELECT column_name AS box, x FROM {{parts/numbers}}
), moments AS (
    SELECT box, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, max(x) AS maximum FROM boxed GROUP BY box
)
SELECT box AS column_name, n, mean, std, minimum, q1, median, q3, maximum, whisker_low, whisker_high, n_outliers
FROM moments JOIN {{parts/boxes}} USING (box)
