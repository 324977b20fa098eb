-- Every logged case with its errors in euros.
SELECT run_name, case_id, actual, predicted, residual, absolute_error, percentage_error FROM {{parts/logged_errors}}
