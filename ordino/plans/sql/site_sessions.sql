WITH uniq AS (
    SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at) = 1
), norm AS (
    SELECT visit_id, user_id, ts, lower(trim(split_part(page, '?', 1), ' ')) AS base FROM uniq
), views AS (
    SELECT visit_id, user_id, ts,
        CASE WHEN base <> '/' AND ends_with(base, '/') THEN substr(base, 1, length(base) - 1) ELSE base END AS page
    FROM norm
), marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, visit_id) > INTERVAL 30 MINUTE, true) AS opens
    FROM views
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts, visit_id) AS session_no FROM marked
)
SELECT user_id, CAST(session_no AS BIGINT) AS session_no, min(ts) AS started, max(ts) AS ended, count(*) AS views,
    nullif(arg_min_null(page, (ts, visit_id)), '') AS entry_page, nullif(arg_max_null(page, (ts, visit_id)), '') AS exit_page
FROM numbered GROUP BY ALL
