-- The numeric columns of the postings below one another; x is null unless it is finite.
SELECT column_name, if(isfinite(amount), amount, NULL) AS x
FROM postings UNPIVOT INCLUDE NULLS (
    amount FOR column_name IN (company_size, revenue, min_salary, max_salary, mean_salary)
)
