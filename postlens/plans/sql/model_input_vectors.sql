-- The published model's inputs for each accepted request.
WITH to_score AS (SELECT request_id AS id, * FROM {{parts/requests}} WHERE accepted)
SELECT id AS request_id, list(x ORDER BY slot) AS inputs FROM {{parts/inputs}} GROUP BY id
