-- Ownership, size and revenue of every raw posting, repaired.
WITH to_repair AS (FROM raw_postings), owners AS (SELECT ownership FROM raw_postings)
FROM {{parts/repaired}}
