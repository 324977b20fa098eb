-- Typical pay of recent raw postings for each seniority level.
WITH paid AS (SELECT seniority_level, mean_salary FROM {{parts/recent}} JOIN {{parse_salary}} USING (posting_id))
SELECT seniority_level, count(*) AS n, avg(mean_salary) AS mean, stddev_samp(mean_salary) AS std,
    median(mean_salary) AS median
FROM {{parts/within_fences}}
GROUP BY seniority_level
