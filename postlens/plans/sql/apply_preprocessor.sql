-- The holdout postings, encoded.
WITH indicators AS (
    SELECT posting_id, feature FROM {{one_hot_categories}} UNION ALL FROM {{multi_hot_skills}}
), active AS (
    SELECT posting_id, list(feature ORDER BY feature) AS features FROM indicators GROUP BY posting_id
)
SELECT posting_id, size_scaled, seniority_rank, coalesce(features, []) AS active_features,
    if(isfinite(mean_salary), mean_salary, NULL) AS mean_salary
FROM holdout_postings JOIN {{encode_numeric_features}} USING (posting_id) LEFT JOIN active USING (posting_id)
