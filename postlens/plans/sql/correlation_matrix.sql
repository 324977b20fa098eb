-- Pearson's coefficient for every ordered pair of four numeric columns.
WITH cells AS (
    SELECT posting_id, name, if(isfinite(amount), amount, NULL) AS x
    FROM postings UNPIVOT INCLUDE NULLS (amount FOR name IN (company_size, revenue, min_salary, max_salary))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b USING (posting_id)
GROUP BY ALL
