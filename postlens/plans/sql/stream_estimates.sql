-- The answer to each distinct request, with the day on which it was asked.
WITH requests AS {{parts/requests}}, to_score AS (SELECT request_id AS id, * FROM requests WHERE accepted)
SELECT request_id, requested_at::DATE AS request_day, accepted, predicted_salary,
    'Estimated annual salary: € ' || format('{:,}', 1000 * round_even(predicted_salary / 1000, 0)::BIGINT) AS message
FROM requests LEFT JOIN {{parts/scores}} ON id = request_id
