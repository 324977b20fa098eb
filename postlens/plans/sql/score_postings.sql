-- The published model's estimate for each holdout posting.
WITH skill_texts AS (FROM holdout_postings), to_score AS (SELECT posting_id AS id, * FROM {{parts/skill_lists}})
SELECT * RENAME (id AS posting_id) FROM {{parts/scores}}
