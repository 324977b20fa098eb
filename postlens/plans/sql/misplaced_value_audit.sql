-- Ownership words, euro amounts and nulls in each raw column.
SELECT column_name,
    count(*) FILTER (written IN (SELECT ownership FROM raw_postings)) AS n_owner,
    count(*) FILTER (contains(written, '€')) AS n_euro,
    count(*) FILTER (written IS NULL) AS n_null
FROM raw_postings UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (posting_id))))
GROUP BY column_name
