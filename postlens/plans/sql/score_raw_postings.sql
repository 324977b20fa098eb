-- Advertised against estimated pay for each cleaned raw posting.
WITH to_fill AS MATERIALIZED {{engineer_features}}, skill_texts AS {{parts/filled}}, to_score AS (
    SELECT posting_id AS id, * FROM {{parts/skill_lists}}
)
SELECT posting_id, location, mean_salary AS advertised_salary, predicted_salary, mean_salary - predicted_salary AS gap
FROM to_fill JOIN {{parts/scores}} ON id = posting_id
