-- Work mode and seniority within each region.
WITH placed AS (
    FROM postings WHERE location NOT IN ('Remote', 'multi-location', 'Other')
), pairs(chart, row_value, column_value) AS (
    SELECT 'location_status', location, status FROM placed
    UNION ALL SELECT 'headquarter_status', headquarter, status FROM postings
    UNION ALL SELECT 'location_seniority', location, seniority_level FROM placed
), counts AS (
    SELECT *, count(*) AS n_postings, sum(n_postings) OVER (PARTITION BY chart, row_value) AS total
    FROM pairs
    WHERE row_value IS NOT NULL AND column_value IS NOT NULL
    GROUP BY chart, row_value, column_value
)
SELECT * EXCLUDE (total), round_even(1000 * n_postings / total, 0) / 10 AS "percent" FROM counts
