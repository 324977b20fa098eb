-- The one row of fill values that the postings give.
WITH counts AS (
    SELECT column_name, written, count(written) AS k FROM {{parts/texts}} GROUP BY ALL
)
SELECT
    first(written ORDER BY k DESC, written) FILTER (column_name = 'seniority_level') AS seniority_level,
    first(written ORDER BY k DESC, written) FILTER (column_name = 'status') AS status,
    first(written ORDER BY k DESC, written) FILTER (column_name = 'ownership') AS ownership,
    (SELECT median(company_size) FROM postings WHERE isfinite(company_size)) AS company_size
FROM counts
