-- Position, type and completeness of each cleaned column.
WITH cells AS (
    SELECT column_name, 'double' AS data_type, x IS NULL AS is_missing FROM {{parts/numbers}}
    UNION ALL
    SELECT column_name, 'string', written IS NULL FROM {{parts/texts}}
)
SELECT column_name,
    list_position([
        'job_title', 'seniority_level', 'status', 'company', 'location', 'headquarter', 'industry', 'ownership',
        'company_size', 'revenue', 'skills', 'min_salary', 'max_salary', 'mean_salary'
    ], column_name)::INTEGER AS column_no,
    data_type, count(*) FILTER (NOT is_missing) AS n_present, count(*) FILTER (is_missing) AS n_missing
FROM cells
GROUP BY column_name, data_type
