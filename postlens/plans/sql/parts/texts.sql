-- The text columns of the postings below one another.
SELECT column_name, written
FROM postings UNPIVOT INCLUDE NULLS (
    written FOR column_name IN (
        job_title, seniority_level, status, company, location, headquarter, industry, ownership, skills
    )
)
