-- Each holdout posting's estimate at all four seniority levels.
WITH skill_texts AS (
    SELECT * REPLACE (unnest(['junior', 'midlevel', 'senior', 'lead']) AS seniority_level) FROM holdout_postings
), to_score AS (
    SELECT {posting_id: posting_id, seniority: seniority_level} AS id, * FROM {{parts/skill_lists}}
)
SELECT id.posting_id,
    max(predicted_salary) FILTER (id.seniority = 'junior') AS junior_salary,
    max(predicted_salary) FILTER (id.seniority = 'midlevel') AS midlevel_salary,
    max(predicted_salary) FILTER (id.seniority = 'senior') AS senior_salary,
    max(predicted_salary) FILTER (id.seniority = 'lead') AS lead_salary,
    junior_salary <= midlevel_salary AND midlevel_salary <= senior_salary AND senior_salary <= lead_salary AS is_ordered
FROM {{parts/scores}}
GROUP BY id.posting_id
