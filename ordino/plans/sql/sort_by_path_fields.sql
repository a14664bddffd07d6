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
), pages AS (
    SELECT page, count(*) AS views, string_split(page, '/') AS fields FROM good GROUP BY page
), cut AS (
    SELECT page, views,
        CASE WHEN len(fields) >= 3 THEN fields[1] || '/' || fields[2] ELSE page END AS section,
        CASE WHEN len(fields) >= 3 THEN array_to_string(fields[3:], '/') END AS rest
    FROM pages
), placed AS (
    SELECT *, CAST(list_reduce(list_transform(string_split(section, ''), lambda c: CAST(unicode(c) AS BIGINT)),
        lambda h, x: (h * 31 + x) % 2147483648, CAST(0 AS BIGINT)) % 12 AS INTEGER) AS shard
    FROM cut
)
SELECT shard, row_number() OVER (PARTITION BY shard ORDER BY section, views DESC, page) AS pos, section, rest, page, views
FROM placed
