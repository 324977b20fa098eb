-- Each run's errors by region, seniority and pay band.
WITH banded AS (
    SELECT *,
        CASE
            WHEN actual <= quantile_cont(actual, 0.25) OVER (PARTITION BY run_name) THEN 'low'
            WHEN actual > quantile_cont(actual, 0.75) OVER (PARTITION BY run_name) THEN 'high'
            ELSE 'middle'
        END AS pay_band
    FROM {{parts/logged_errors}}
), measured AS (
    SELECT {run_name: run_name, dimension: dimension, segment: segment} AS subject, *
    FROM banded UNPIVOT INCLUDE NULLS (segment FOR dimension IN (location, seniority_level, pay_band))
)
SELECT subject.*, n_cases, mae, rmse, mape, mean_residual FROM {{parts/metrics}}
