-- The rows of to_fill with their gaps filled from the postings.
SELECT t.* REPLACE (
    coalesce(t.seniority_level, f.seniority_level) AS seniority_level,
    coalesce(t.status, f.status) AS status,
    coalesce(t.ownership, f.ownership) AS ownership,
    if(isfinite(t.company_size), t.company_size, f.company_size) AS company_size
)
FROM to_fill AS t, {{parts/fills}} AS f
