-- 40 bins for each numeric column.
WITH charted AS (SELECT column_name AS chart, 40 AS bins, x FROM {{parts/numbers}} WHERE x IS NOT NULL)
SELECT * RENAME (chart AS column_name) FROM {{parts/histograms}}
