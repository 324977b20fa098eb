-- The town, country and region of each company seat.
WITH places AS (
    SELECT posting_id,
        CASE WHEN headquarter LIKE '%.%.%' THEN 'multi-location'
            ELSE regexp_replace(regexp_extract(headquarter, '^[^.,]*'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        END AS place
    FROM raw_postings
)
FROM {{parts/resolved}}
