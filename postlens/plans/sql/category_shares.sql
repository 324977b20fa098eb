-- Each category's count and share of its column.
SELECT column_name, category, count(*) AS n_postings,
    100 * n_postings / sum(n_postings) OVER (PARTITION BY column_name) AS "percent"
FROM postings UNPIVOT (category FOR column_name IN (seniority_level, status, location, ownership, industry))
GROUP BY column_name, category
