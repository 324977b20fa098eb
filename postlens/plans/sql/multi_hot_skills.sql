-- The skill indicators of each holdout posting.
WITH ranked AS {{skill_frequencies}}, skill_texts AS (FROM holdout_postings), pooled AS (
    SELECT DISTINCT posting_id, if(in_top_50, skill, 'other') AS pool
    FROM (SELECT posting_id, unnest(skill_list) AS skill FROM {{parts/skill_lists}}) LEFT JOIN ranked USING (skill)
)
SELECT posting_id, 'skill_' || pool AS feature
FROM pooled
WHERE pool IN (SELECT if(in_top_50, skill, 'other') FROM ranked)
