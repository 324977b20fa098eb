-- The lower, upper and mean pay in each salary text.
WITH amounts AS (
    SELECT posting_id, regexp_extract(salary, '€([0-9,.]+) - €([0-9,.]+)', ['low', 'high']) AS pair,
        regexp_extract(salary, '^€([0-9,.]+)$', 1) AS single
    FROM raw_postings
)
SELECT posting_id,
    try_cast(replace(pair.low || single, ',', '') AS DOUBLE) AS min_salary,
    try_cast(replace(pair.high || single, ',', '') AS DOUBLE) AS max_salary,
    (min_salary + max_salary) / 2 AS mean_salary
FROM amounts
