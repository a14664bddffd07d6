WITH toks AS (
    SELECT line_id, regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS t FROM edge_lines
), links AS (
    SELECT line_id, t[1] AS src, t[2] AS dst FROM toks
    WHERE len(t) >= 2 AND t[1] <> '' AND NOT starts_with(t[1], '#')
), simple AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst
), adj AS (
    SELECT a AS src, b AS dst FROM simple UNION ALL SELECT b, a FROM simple
), directed AS (
    SELECT DISTINCT src, dst FROM links WHERE src <> dst
), deg AS (
    SELECT src AS id, count(*) AS degree FROM adj GROUP BY src
)
SELECT id,
    (SELECT count(*) FROM directed WHERE directed.dst = deg.id) AS in_degree,
    (SELECT count(*) FROM directed WHERE directed.src = deg.id) AS out_degree,
    degree, degree / CAST((SELECT count(*) FROM deg) - 1 AS DOUBLE) AS centrality
FROM deg
