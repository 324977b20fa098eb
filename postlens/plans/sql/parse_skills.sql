-- Each posting's skills as an array.
WITH skill_texts AS (SELECT posting_id, skills FROM postings)
SELECT posting_id, well_formed, skill_list FROM {{parts/skill_lists}}
