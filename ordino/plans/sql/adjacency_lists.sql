WITH toks AS (
    SELECT line_id, regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS t FROM edge_lines
), links AS (
    SELECT line_id, t[1] AS src, t[2] AS dst FROM toks
    WHERE len(t) >= 2 AND t[1] <> '' AND NOT starts_with(t[1], '#')
), simple AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst
), adj AS (
    SELECT a AS src, b AS dst FROM simple UNION ALL SELECT b, a FROM simple
)
SELECT src, list_sort(list(dst)) AS items, count(*) AS n_items FROM links GROUP BY src
