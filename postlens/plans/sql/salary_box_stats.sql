-- Box plots of pay, less its top percent, along six dimensions.
WITH kept AS (
    SELECT *, location IN ('multi-location', 'Remote') IS TRUE AS is_placeless
    FROM postings SEMI JOIN {{trim_salary_quantile}} USING (posting_id)
), boxed AS (
    SELECT {dimension: dimension, category: category} AS box, mean_salary AS x
    FROM kept UNPIVOT (category FOR dimension IN (seniority_level, status, location, headquarter, industry, job_title))
    WHERE (dimension IN ('seniority_level', 'status') OR NOT is_placeless)
        AND NOT (dimension = 'job_title' AND category = 'data analyst')
)
SELECT box.*, * EXCLUDE (box) FROM {{parts/boxes}}
