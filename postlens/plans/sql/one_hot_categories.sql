-- The category indicators of each holdout posting.
WITH known AS {{parts/categories}}, to_fill AS (FROM holdout_postings)
SELECT posting_id, feature, source_column
FROM {{parts/categorized}} JOIN known USING (source_column, category)
WHERE category_no > 1
