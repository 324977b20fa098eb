-- Nulls before and after cleaning in each derived column.
WITH changes AS (
    SELECT unnest(['location', 'headquarter', 'ownership', 'company_size', 'revenue', 'mean_salary']) AS column_name,
        unnest([r.location, r.headquarter, r.ownership, r.company_size, r.revenue, r.salary]) IS NULL AS was_null,
        unnest([
            c.location, c.headquarter, c.ownership, c.company_size::VARCHAR, c.revenue::VARCHAR, c.mean_salary::VARCHAR
        ]) IS NULL AS is_null
    FROM raw_postings AS r JOIN {{engineer_features}} AS c USING (posting_id)
)
SELECT column_name, count(*) FILTER (was_null) AS null_before, count(*) FILTER (is_null) AS null_after,
    count(*) FILTER (was_null AND NOT is_null) AS n_recovered, count(*) FILTER (is_null AND NOT was_null) AS n_lost
FROM changes
GROUP BY column_name
