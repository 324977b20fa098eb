-- The rows of to_repair, cleaned, with the ownership words of owners.
SELECT posting_id, job_title, seniority_level, status, company, job.region_name AS location,
    seat.region_name AS headquarter, industry, facts.ownership, facts.company_size, facts.revenue, skills,
    min_salary, max_salary, mean_salary
FROM to_repair
JOIN {{parts/repaired}} AS facts USING (posting_id)
JOIN {{resolve_job_location}} AS job USING (posting_id)
JOIN {{resolve_headquarter}} AS seat USING (posting_id)
JOIN {{parse_salary}} USING (posting_id)
