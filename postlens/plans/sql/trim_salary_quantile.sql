-- The postings whose pay is at most the 99th percentile.
SELECT posting_id, mean_salary, quantile_cont(mean_salary, 0.99::DOUBLE) OVER () AS upper_bound
FROM postings
WHERE isfinite(mean_salary)
QUALIFY mean_salary <= upper_bound
