-- The values that the request form offers.
SELECT DISTINCT field, choice
FROM postings UNPIVOT (choice FOR field IN (seniority_level, status, location, headquarter, industry, ownership))
WHERE choice <> 'Remote'
