-- The published model's prediction for each row of to_score.
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT id, map(list(feature), list(x)) AS x FROM {{parts/inputs}} GROUP BY id
), splits AS MATERIALIZED (
    SELECT node.*, if(l.n_rows > r.n_rows, node.left_id, node.right_id) AS default_id
    FROM model_nodes AS node
    JOIN model_nodes AS l ON l.node_id = node.left_id
    JOIN model_nodes AS r ON r.node_id = node.right_id
    WHERE NOT node.is_leaf
), walks AS (
    SELECT id, node_id FROM inputs, model_nodes WHERE node_depth = 0
    UNION ALL
    SELECT id, if(isfinite(x[feature]), if(x[feature] <= threshold, left_id, right_id), default_id)
    FROM walks JOIN splits USING (node_id) JOIN inputs USING (id)
)
SELECT id, avg(log_value) AS log_prediction, round_even(exp(log_prediction) - 1, 0)::BIGINT AS predicted_salary
FROM walks JOIN model_nodes USING (node_id)
WHERE is_leaf
GROUP BY id
