-- The country and region of each row of places (posting_id, place).
WITH entries AS (
    SELECT place AS name, arg_max(country, entry_no) AS country FROM place_countries GROUP BY place
), cut AS (
    SELECT *,
        CASE WHEN contains(place, '(')
            THEN regexp_replace(split_part(place, '(', 1), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            ELSE place
        END AS name
    FROM places
), tokens AS (
    SELECT posting_id, token, position
    FROM cut, unnest(regexp_extract_all(name, '[^\s\v\x85\pZ]+')) WITH ORDINALITY AS split(token, position)
), by_token AS (
    SELECT posting_id, arg_min(country, position) AS country
    FROM tokens JOIN entries ON token = name
    GROUP BY posting_id
), placed AS (
    SELECT posting_id, place,
        CASE
            WHEN place IS NULL OR entries.country IS NOT NULL THEN entries.country
            WHEN contains(lower(name), 'multi-location') THEN 'multi-location'
            ELSE coalesce(by_token.country, 'Unrecognized')
        END AS country
    FROM cut LEFT JOIN entries USING (name) LEFT JOIN by_token USING (posting_id)
)
SELECT posting_id, place, country, region_name FROM placed LEFT JOIN country_regions USING (country)
