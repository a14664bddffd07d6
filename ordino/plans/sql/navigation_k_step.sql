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
), q2 AS MATERIALIZED (
    SELECT a.src, b.dst, sum(a.p * b.p) AS p FROM q a JOIN q b ON a.dst = b.src GROUP BY 1, 2
)
SELECT a.src, b.dst, sum(a.p * b.p) AS p FROM q2 a JOIN q b ON a.dst = b.src GROUP BY 1, 2 HAVING sum(a.p * b.p) > 0
