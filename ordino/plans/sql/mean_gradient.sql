WITH obs AS (
    SELECT features[1] AS x0, features[2] AS x1, features[3] AS x2, y FROM observations
    WHERE y IS NOT NULL AND features[1] IS NOT NULL AND features[2] IS NOT NULL AND features[3] IS NOT NULL
), resid AS (
    SELECT x0, x1, x2, 0.5 + 1.0 * x0 + 0.2 * x1 + 1.0 * x2 - y AS r FROM obs
)
SELECT 'intercept' AS feature, avg(r) AS gradient FROM resid
UNION ALL SELECT 'x0', avg(r * x0) FROM resid
UNION ALL SELECT 'x1', avg(r * x1) FROM resid
UNION ALL SELECT 'x2', avg(r * x2) FROM resid
