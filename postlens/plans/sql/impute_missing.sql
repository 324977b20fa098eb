-- The holdout postings with their gaps filled.
WITH to_fill AS (FROM holdout_postings)
SELECT posting_id, seniority_level, status, ownership, company_size FROM {{parts/filled}}
