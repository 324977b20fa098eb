-- The categories of the postings, numbered within their column; number 1 is the baseline.
WITH to_fill AS (FROM postings)
SELECT source_column, category, source_column || '_' || category AS feature,
    row_number() OVER (PARTITION BY source_column ORDER BY category = 'nan', category) AS category_no
FROM {{parts/categorized}}
GROUP BY source_column, category
