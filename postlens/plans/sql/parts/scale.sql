-- The centre and spread of the filled company sizes of the postings.
WITH to_fill AS (FROM postings)
SELECT avg(company_size) AS center, if(min(company_size) = max(company_size), 1, stddev_pop(company_size)) AS spread
FROM {{parts/filled}}
