-- The postings left after cutting the top percent of sizes and then of the remaining pay.
WITH sized AS (
    SELECT posting_id, company_size, mean_salary, quantile_cont(company_size, 0.99::DOUBLE) OVER () AS size_bound
    FROM postings
    WHERE isfinite(company_size)
    QUALIFY company_size <= size_bound
)
SELECT *, quantile_cont(mean_salary, 0.99::DOUBLE) OVER () AS salary_bound
FROM sized
WHERE isfinite(mean_salary)
QUALIFY mean_salary <= salary_bound
