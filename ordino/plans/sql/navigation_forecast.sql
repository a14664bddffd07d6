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
    SELECT page, ts, lead(page) OVER w AS next_page, lead(ts) OVER w AS next_ts,
        CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN lag(page) OVER w END AS prev_page
    FROM good WINDOW w AS (PARTITION BY user_id ORDER BY ts, visit_id)
), pairs AS (
    SELECT *, next_ts >= TIMESTAMP '2026-03-23 00:00:00' AS test FROM seq WHERE next_ts - ts <= INTERVAL 30 MINUTE
), popular AS (
    SELECT next_page AS guess FROM pairs WHERE NOT test GROUP BY 1 ORDER BY count(*) DESC, next_page LIMIT 1
), first AS (
    SELECT page, next_page AS guess FROM pairs WHERE NOT test GROUP BY page, next_page
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY count(*) DESC, next_page) = 1
), second AS (
    SELECT prev_page, page, next_page AS guess FROM pairs WHERE NOT test AND prev_page IS NOT NULL GROUP BY prev_page, page, next_page
    QUALIFY row_number() OVER (PARTITION BY prev_page, page ORDER BY count(*) DESC, next_page) = 1
), guesses AS (
    SELECT next_page, (SELECT guess FROM popular) AS popular, first.guess AS f, second.guess AS s
    FROM pairs LEFT JOIN first USING (page) LEFT JOIN second ON second.prev_page = pairs.prev_page AND second.page = pairs.page
    WHERE test
), scored AS (
    SELECT 'popular' AS model, popular = next_page AS hit FROM guesses
    UNION ALL SELECT 'first', coalesce(f, popular) = next_page FROM guesses
    UNION ALL SELECT 'second', coalesce(s, f, popular) = next_page FROM guesses
)
SELECT m.model, count(s.model) AS n, count(*) FILTER (hit) AS hits,
    CASE WHEN count(s.model) > 0 THEN count(*) FILTER (hit) / count(s.model) END AS accuracy
FROM (VALUES ('popular'), ('first'), ('second')) m(model) LEFT JOIN scored s USING (model) GROUP BY 1
