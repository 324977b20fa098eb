-- Every input of the published model for each row of to_score, which has an id and a skill_list.
SELECT id, feature, slot,
    (CASE source_column
        WHEN 'company_size' THEN company_size
        WHEN 'seniority_level' THEN
            coalesce(list_position(['junior', 'midlevel', 'senior', 'lead'], seniority_level), -1)
        WHEN 'skills' THEN list_contains(skill_list, category)::DOUBLE
        ELSE (category IS NOT DISTINCT FROM CASE source_column
            WHEN 'status' THEN status
            WHEN 'location' THEN location
            WHEN 'headquarter' THEN headquarter
            WHEN 'industry' THEN industry
            WHEN 'ownership' THEN ownership
        END)::DOUBLE
    END - center) / spread AS x
FROM to_score, model_features
