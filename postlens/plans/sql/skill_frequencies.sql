-- All skills, counted and ranked.
SELECT skill, count(*) AS n_mentions, count(DISTINCT posting_id) AS n_postings,
    row_number() OVER (ORDER BY n_mentions DESC, skill) AS freq_rank, freq_rank <= 50 AS in_top_50
FROM (SELECT posting_id, unnest(skill_list) AS skill FROM {{parse_skills}})
GROUP BY skill
