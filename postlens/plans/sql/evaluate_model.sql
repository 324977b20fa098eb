-- The published model's metrics and grades on the filled holdout postings.
WITH to_fill AS (FROM holdout_postings), skill_texts AS {{parts/filled}}, to_score AS (
    SELECT posting_id AS id, * FROM {{parts/skill_lists}}
), cases AS (
    SELECT 'all' AS subject, mean_salary AS actual, predicted_salary::DOUBLE AS predicted
    FROM holdout_postings JOIN {{parts/scores}} ON id = posting_id
), measured AS {{parts/errors}}
SELECT n_cases, (SELECT count(*) FROM holdout_postings) - n_cases AS n_skipped, mae, rmse, r2, mape, within_10,
    CASE WHEN r2 >= 0.9 THEN 'excellent' WHEN r2 >= 0.8 THEN 'good' WHEN r2 >= 0.7 THEN 'moderate'
        ELSE 'needs improvement'
    END AS fit_grade,
    CASE WHEN mape <= 10 THEN 'high' WHEN mape <= 20 THEN 'moderate' ELSE 'needs improvement' END AS accuracy_grade
FROM {{parts/metrics}}
