-- The distinct requests with their typed skills, and whether they have all inputs.
WITH skill_texts AS (SELECT DISTINCT * FROM salary_requests)
SELECT * EXCLUDE (skill_list, typed_list), typed_list AS skill_list,
    seniority_level || status || location || headquarter || industry || ownership || skills IS NOT NULL
        AND isfinite(company_size) IS TRUE AS accepted
FROM {{parts/skill_lists}}
