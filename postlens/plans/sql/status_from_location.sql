-- The leftmost piece of each location that is a known status.
WITH pieces AS (
    SELECT posting_id, position, regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS location_status
    FROM raw_postings, unnest(string_split(lower(location), '.')) WITH ORDINALITY AS split(piece, position)
), found AS (
    SELECT posting_id, arg_min(location_status, position) AS location_status
    FROM pieces
    WHERE location_status IN (SELECT status FROM raw_postings)
    GROUP BY posting_id
)
SELECT posting_id, status, location_status, status IS NULL AND location_status IS NOT NULL AS can_fill
FROM raw_postings LEFT JOIN found USING (posting_id)
