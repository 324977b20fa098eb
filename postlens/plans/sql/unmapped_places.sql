-- Headquarter towns and countries that the lookups lack.
WITH towns AS (
    SELECT regexp_replace(regexp_extract(headquarter, '^[^.,]*'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name
    FROM raw_postings
), countries AS (
    FROM {{resolve_job_location}} UNION ALL FROM {{resolve_headquarter}}
)
SELECT 'place' AS kind, name, count(*) AS n_postings
FROM towns ANTI JOIN place_countries ON name = place
WHERE name IS NOT NULL
GROUP BY name
UNION ALL
SELECT 'country', country, count(DISTINCT posting_id)
FROM countries ANTI JOIN country_regions USING (country)
WHERE country IS NOT NULL
GROUP BY country
