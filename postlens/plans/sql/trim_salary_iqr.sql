-- The postings within the fences, with their pay in dollars.
WITH paid AS (FROM postings)
SELECT posting_id, mean_salary, mean_salary * 1.08 AS mean_salary_usd FROM {{parts/within_fences}}
