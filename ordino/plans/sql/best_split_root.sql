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
), numeric AS (
    SELECT c.feature, c.threshold,
        count(CASE WHEN o.v <= c.threshold THEN 1 END) AS n_left,
        count(CASE WHEN o.v IS NULL OR o.v > c.threshold THEN 1 END) AS n_right,
        avg(CASE WHEN o.v <= c.threshold THEN o.y END) AS left_value,
        avg(CASE WHEN o.v IS NULL OR o.v > c.threshold THEN o.y END) AS right_value,
        coalesce(var_pop(o.y), 0) * count(*) AS sse,
        coalesce(var_pop(CASE WHEN o.v <= c.threshold THEN o.y END), 0)
            * count(CASE WHEN o.v <= c.threshold THEN 1 END) AS sse_l,
        coalesce(var_pop(CASE WHEN o.v IS NULL OR o.v > c.threshold THEN o.y END), 0)
            * count(CASE WHEN o.v IS NULL OR o.v > c.threshold THEN 1 END) AS sse_r
    FROM cand c JOIN (
        SELECT y, 'x0' AS feature, x0 AS v FROM obs UNION ALL SELECT y, 'x1', x1 FROM obs UNION ALL SELECT y, 'x2', x2 FROM obs
    ) o ON o.feature = c.feature
    GROUP BY c.feature, c.threshold
), numeric_scored AS (
    SELECT *, CASE WHEN n_left = 0 OR n_right = 0 THEN 0.0 ELSE sse - sse_l - sse_r END AS gain FROM numeric
), cats AS (
    SELECT cat, avg(y) AS m FROM obs GROUP BY cat
), ranked AS (
    SELECT cat, row_number() OVER (ORDER BY m, cat) AS rk,
        array_to_string(list(cat) OVER (ORDER BY m, cat ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), ',') AS left_set
    FROM cats
), prefixes AS (
    SELECT rk AS k, left_set FROM ranked WHERE rk < (SELECT count(*) FROM cats)
), categorical AS (
    SELECT p.left_set,
        count(CASE WHEN r.rk <= p.k THEN 1 END) AS n_left,
        count(CASE WHEN r.rk > p.k THEN 1 END) AS n_right,
        avg(CASE WHEN r.rk <= p.k THEN o.y END) AS left_value,
        avg(CASE WHEN r.rk > p.k THEN o.y END) AS right_value,
        var_pop(o.y) * count(*)
            - coalesce(var_pop(CASE WHEN r.rk <= p.k THEN o.y END), 0) * count(CASE WHEN r.rk <= p.k THEN 1 END)
            - coalesce(var_pop(CASE WHEN r.rk > p.k THEN o.y END), 0) * count(CASE WHEN r.rk > p.k THEN 1 END) AS gain
    FROM prefixes p, obs o JOIN ranked r ON r.cat = o.cat
    GROUP BY p.left_set
), cands AS (
    SELECT feature, threshold, CAST(NULL AS VARCHAR) AS left_set, gain, left_value, right_value, n_left, n_right
    FROM numeric_scored
    UNION ALL
    SELECT 'segment', CAST(NULL AS DOUBLE), left_set, gain, left_value, right_value, n_left, n_right FROM categorical
), keyed AS (
    SELECT *, CASE WHEN gain = 0 THEN 0.0
        ELSE round(gain, CAST(8 - floor(log10(abs(gain))) AS INTEGER)) END AS gain9
    FROM cands
)
SELECT CAST(0 AS BIGINT) AS node, feature, threshold, left_set, gain, left_value, right_value, n_left, n_right
FROM keyed ORDER BY gain9 DESC, feature, threshold NULLS FIRST LIMIT 1
