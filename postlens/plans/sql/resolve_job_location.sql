-- The place, country and region of each job.
WITH widest AS (
    SELECT *, split_part(split_part(location, '.', 1), ',', -1) AS part,
        regexp_replace(part, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed
    FROM raw_postings
), places AS (
    SELECT posting_id,
        CASE
            WHEN location IS NULL THEN NULL
            WHEN location LIKE '%.%.%' THEN 'multi-location'
            WHEN trimmed IN ('On-site', 'Hybrid') THEN headquarter
            ELSE trimmed
        END AS place
    FROM widest
)
FROM {{parts/resolved}}
