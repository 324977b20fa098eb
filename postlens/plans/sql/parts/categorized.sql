-- The five categories of each row of to_fill, after filling.
SELECT posting_id, source_column, coalesce(written, 'nan') AS category
FROM {{parts/filled}}
UNPIVOT INCLUDE NULLS (written FOR source_column IN (status, location, headquarter, industry, ownership))
