-- Which raw columns are null together.
WITH patterns AS (
    SELECT concat(*COLUMNS(* EXCLUDE (posting_id))) AS pattern
    FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM raw_postings)
)
SELECT pattern, length(replace(pattern, '0', ''))::INTEGER AS n_null_columns, count(*) AS n_postings,
    n_postings / (SELECT count(*) FROM raw_postings) AS share
FROM patterns
GROUP BY pattern
