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
), parents AS (
    SELECT left_id AS node_id, node_id AS parent_id, 'x' || feature || ' <= ' || CAST(threshold AS VARCHAR) AS cond
    FROM tree_nodes WHERE left_id IS NOT NULL
    UNION ALL
    SELECT right_id, node_id, 'x' || feature || ' > ' || CAST(threshold AS VARCHAR)
    FROM tree_nodes WHERE right_id IS NOT NULL
), rules AS (
    SELECT CAST(0 AS BIGINT) AS node_id, CAST(NULL AS BIGINT) AS parent_id, '' AS rule
    UNION ALL
    SELECT p.node_id, p.parent_id, CASE WHEN r.rule = '' THEN p.cond ELSE r.rule || ' and ' || p.cond END
    FROM rules r JOIN parents p ON p.parent_id = r.node_id
)
SELECT t.node_id, r.parent_id, r.rule, count(w.obs_id) AS n, avg(w.y) AS value, var_pop(w.y) AS mse
FROM tree_nodes t JOIN rules r ON r.node_id = t.node_id LEFT JOIN walk w ON w.node_id = t.node_id
GROUP BY t.node_id, r.parent_id, r.rule
