-- The answer to each distinct request.
SELECT * EXCLUDE (request_day) FROM {{stream_estimates}}
