WITH uniq AS (
    SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at) = 1
), norm AS (
    SELECT visit_id, user_id, ts, lower(trim(split_part(page, '?', 1), ' ')) AS base FROM uniq
), views AS (
    SELECT visit_id, user_id, ts,
        CASE WHEN base <> '/' AND ends_with(base, '/') THEN substr(base, 1, length(base) - 1) ELSE base END AS page
    FROM norm
), good AS (
    SELECT * FROM views WHERE page IS NOT NULL AND page <> ''
), seq AS (
    SELECT user_id, page,
        lead(page) OVER (PARTITION BY user_id ORDER BY ts, visit_id) AS next1,
        lead(page, 2) OVER (PARTITION BY user_id ORDER BY ts, visit_id) AS next2
    FROM good
), pairs AS (
    SELECT page AS context, next1 AS next_state FROM seq WHERE next1 IS NOT NULL
), model AS (
    SELECT context, next_state, count(*) AS n FROM pairs GROUP BY 1, 2
), q AS (
    SELECT context AS src, next_state AS dst, n / sum(n) OVER (PARTITION BY context) AS p FROM model
),
x0 AS MATERIALIZED (SELECT '/' AS page, CAST(1.0 AS DOUBLE) AS p),
x1 AS MATERIALIZED (SELECT q.dst AS page, sum(x.p * q.p) AS p FROM q JOIN x0 x ON x.page = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0),
x2 AS MATERIALIZED (SELECT q.dst AS page, sum(x.p * q.p) AS p FROM q JOIN x1 x ON x.page = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0),
x3 AS MATERIALIZED (SELECT q.dst AS page, sum(x.p * q.p) AS p FROM q JOIN x2 x ON x.page = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0),
x4 AS MATERIALIZED (SELECT q.dst AS page, sum(x.p * q.p) AS p FROM q JOIN x3 x ON x.page = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0),
x5 AS MATERIALIZED (SELECT q.dst AS page, sum(x.p * q.p) AS p FROM q JOIN x4 x ON x.page = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0),
x6 AS MATERIALIZED (SELECT q.dst AS page, sum(x.p * q.p) AS p FROM q JOIN x5 x ON x.page = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0),
x7 AS MATERIALIZED (SELECT q.dst AS page, sum(x.p * q.p) AS p FROM q JOIN x6 x ON x.page = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0),
x8 AS MATERIALIZED (SELECT q.dst AS page, sum(x.p * q.p) AS p FROM q JOIN x7 x ON x.page = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0),
x9 AS MATERIALIZED (SELECT q.dst AS page, sum(x.p * q.p) AS p FROM q JOIN x8 x ON x.page = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0),
x10 AS MATERIALIZED (SELECT q.dst AS page, sum(x.p * q.p) AS p FROM q JOIN x9 x ON x.page = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0)
SELECT CAST(1 AS INTEGER) AS step, page, p FROM x1
UNION ALL
SELECT CAST(2 AS INTEGER) AS step, page, p FROM x2
UNION ALL
SELECT CAST(3 AS INTEGER) AS step, page, p FROM x3
UNION ALL
SELECT CAST(4 AS INTEGER) AS step, page, p FROM x4
UNION ALL
SELECT CAST(5 AS INTEGER) AS step, page, p FROM x5
UNION ALL
SELECT CAST(6 AS INTEGER) AS step, page, p FROM x6
UNION ALL
SELECT CAST(7 AS INTEGER) AS step, page, p FROM x7
UNION ALL
SELECT CAST(8 AS INTEGER) AS step, page, p FROM x8
UNION ALL
SELECT CAST(9 AS INTEGER) AS step, page, p FROM x9
UNION ALL
SELECT CAST(10 AS INTEGER) AS step, page, p FROM x10
