WITH uniq AS (
    SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at) = 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, visit_id) AS pos, visit_id, ts, page FROM uniq
