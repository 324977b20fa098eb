-- Count, distinct values and most frequent value of each text column.
WITH counts AS (SELECT column_name, written, count(written) AS k FROM {{parts/texts}} GROUP BY ALL)
SELECT column_name, sum(k)::BIGINT AS n, count(written) AS n_distinct,
    first(written ORDER BY k DESC, written) AS top_value, nullif(max(k), 0) AS top_count
FROM counts
GROUP BY column_name
