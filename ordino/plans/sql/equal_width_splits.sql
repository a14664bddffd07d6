WITH obs AS (
    SELECT obs_id, coalesce(segment, 'NULL') AS cat, features[1] AS x0, features[2] AS x1, features[3] AS x2, y
    FROM observations WHERE y IS NOT NULL
), long AS (
    SELECT 'x0' AS feature, x0 AS x, y FROM obs WHERE x0 IS NOT NULL
    UNION ALL SELECT 'x1', x1, y FROM obs WHERE x1 IS NOT NULL
    UNION ALL SELECT 'x2', x2, y FROM obs WHERE x2 IS NOT NULL
), rng AS (
    SELECT feature, min(x) AS a, max(x) AS b FROM long GROUP BY feature
), cand AS (
    SELECT feature, CAST(i AS INTEGER) AS idx, a + i * (b - a) / 10.0 AS threshold FROM rng, range(1, 11) r(i)
)
SELECT feature, idx, threshold FROM cand
