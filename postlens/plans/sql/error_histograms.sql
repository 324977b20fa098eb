-- 30 bins of each run's residuals and percentage errors.
WITH charted AS (
    SELECT {run_name: run_name, measure: measure} AS chart, 30 AS bins, x
    FROM {{prediction_errors}} UNPIVOT (x FOR measure IN (residual, percentage_error))
)
SELECT chart.*, bin_no, bin_low, bin_high, n FROM {{parts/histograms}}
