WITH RECURSIVE obs AS (
    SELECT obs_id, features[1] AS x0, features[2] AS x1, features[3] AS x2, y FROM observations WHERE y IS NOT NULL
), walk AS (
    SELECT obs_id, x0, x1, x2, y, CAST(0 AS BIGINT) AS node_id FROM obs
    UNION ALL
    SELECT w.obs_id, w.x0, w.x1, w.x2, w.y,
        CASE WHEN (CASE t.feature WHEN 0 THEN w.x0 WHEN 1 THEN w.x1 WHEN 2 THEN w.x2 END) <= t.threshold
            THEN t.left_id ELSE t.right_id END
    FROM walk w JOIN tree_nodes t ON t.node_id = w.node_id
    WHERE t.left_id IS NOT NULL
)
SELECT t.node_id, count(w.obs_id) AS n, coalesce(sum(w.y), 0.0) AS sum_y, coalesce(sum(w.y * w.y), 0.0) AS sum_y2,
    avg(w.y) AS mean, var_pop(w.y) AS mse
FROM tree_nodes t LEFT JOIN walk w ON w.node_id = t.node_id
GROUP BY t.node_id
