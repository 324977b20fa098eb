-- Box-plot statistics of x for each box of boxed (box, x).
WITH quartiles AS (
    SELECT box, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3
    FROM boxed
    GROUP BY box
)
SELECT box, n, q1, median, q3,
    least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM boxed JOIN quartiles USING (box)
GROUP BY box, n, q1, median, q3
