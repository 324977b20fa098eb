-- Four metrics for each run, null where one is undefined.
WITH extras AS (
    SELECT run_name, median(absolute_error) AS median_absolute_error,
        if(bool_and(actual > 0 AND predicted > 0), avg(try(ln(predicted / actual))), NULL) AS mean_log_ratio
    FROM {{prediction_errors}}
    GROUP BY run_name
), scores AS (
    FROM extras JOIN {{regression_metrics}} USING (run_name)
)
SELECT run_name, metric, score, score IS NULL AS failed
FROM scores UNPIVOT INCLUDE NULLS (score FOR metric IN (r2, mae, median_absolute_error, mean_log_ratio))
