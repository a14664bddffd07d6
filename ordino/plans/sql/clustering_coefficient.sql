WITH toks AS (
    SELECT line_id, regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS t FROM edge_lines
), links AS (
    SELECT line_id, t[1] AS src, t[2] AS dst FROM toks
    WHERE len(t) >= 2 AND t[1] <> '' AND NOT starts_with(t[1], '#')
), simple AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst
), adj AS (
    SELECT a AS src, b AS dst FROM simple UNION ALL SELECT b, a FROM simple
), deg AS (
    SELECT src AS id, count(*) AS k FROM adj GROUP BY src
), tri AS (
    SELECT x.a AS u, x.b AS v, y.b AS w FROM simple x JOIN simple y ON x.a = y.a AND x.b < y.b
    JOIN simple z ON z.a = x.b AND z.b = y.b
), per AS (
    SELECT id, count(*) AS t FROM (SELECT u AS id FROM tri UNION ALL SELECT v FROM tri UNION ALL SELECT w FROM tri) GROUP BY id
)
SELECT deg.id, coalesce(per.t, 0) AS triangles,
    CASE WHEN k < 2 THEN 0.0 ELSE 2.0 * coalesce(per.t, 0) / (k * (k - 1)) END AS coefficient
FROM deg LEFT JOIN per USING (id)
