-- Categories and skills in requests that no posting has.
WITH requests AS {{parts/requests}}, asked AS (
    SELECT request_id, requested_at, field, unseen_value
    FROM requests
    UNPIVOT (unseen_value FOR field IN (seniority_level, status, location, headquarter, industry, ownership))
    UNION
    SELECT request_id, requested_at, 'skills', unnest([skill FOR skill IN skill_list IF skill <> '']) FROM requests
), known(field, unseen_value) AS (
    FROM {{parts/texts}} WHERE column_name <> 'skills'
    UNION SELECT 'skills', skill FROM {{skill_frequencies}}
)
SELECT field, unseen_value, count(*) AS n_requests, min(requested_at)::DATE AS first_seen
FROM asked ANTI JOIN known USING (field, unseen_value)
GROUP BY ALL
