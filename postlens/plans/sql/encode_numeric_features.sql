-- Scaled size, seniority rank and logarithms of each holdout posting.
WITH scale AS {{parts/scale}}, to_fill AS (FROM holdout_postings)
SELECT posting_id, (company_size - center) / spread AS size_scaled,
    coalesce(list_position(['junior', 'midlevel', 'senior', 'lead'], seniority_level), -1)::INTEGER AS seniority_rank,
    CASE WHEN company_size >= 0 THEN ln(1 + company_size) END AS log_size,
    CASE WHEN isfinite(mean_salary) AND mean_salary >= 0 THEN ln(1 + mean_salary) END AS log_salary
FROM {{parts/filled}}, scale
