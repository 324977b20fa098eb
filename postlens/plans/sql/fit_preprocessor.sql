-- The whole preprocessing state of the postings.
WITH fills AS {{parts/fills}}, categories AS {{parts/categories}}, features(block, category_no, name) AS (
    VALUES (0, 1, 'company_size'), (0, 2, 'seniority_level')
    UNION
    SELECT list_position(['status', 'location', 'headquarter', 'industry', 'ownership'], source_column), category_no,
        feature
    FROM categories
    WHERE category_no > 1
    UNION
    SELECT 6, 0, 'skill_' || if(in_top_50, skill, 'other') FROM {{skill_frequencies}}
)
SELECT 'feature' AS kind, name, NULL::VARCHAR AS text_value,
    (row_number() OVER (ORDER BY block, category_no, name) - 1)::DOUBLE AS number_value
FROM features
UNION ALL
SELECT 'fill', unnest(['seniority_level', 'status', 'ownership']), unnest([seniority_level, status, ownership]), NULL
FROM fills
UNION ALL SELECT 'fill', 'company_size', NULL, company_size FROM fills
UNION ALL SELECT 'scale', unnest(['center', 'spread']), NULL, unnest([center, spread]) FROM {{parts/scale}}
UNION ALL SELECT 'baseline', source_column, category, NULL FROM categories WHERE category_no = 1
