WITH valid AS (
    SELECT line_id, CAST(regexp_extract(line, '^(-?[0-9]+)\t', 1) AS BIGINT) AS src,
        regexp_extract_all(regexp_extract(line, '\{(.*)\}', 1), '(?:''(-?[0-9]+)''|"(-?[0-9]+)"|(-?[0-9]+)) *: *(-?[0-9]+)') AS items
    FROM adjacency_lines
    WHERE regexp_full_match(line, '(-?[0-9]+)\t\{ *(?:(?:''(-?[0-9]+)''|"(-?[0-9]+)"|(-?[0-9]+)) *: *(-?[0-9]+)(?: *, *(?:''(-?[0-9]+)''|"(-?[0-9]+)"|(-?[0-9]+)) *: *(-?[0-9]+))*)? *\}')
), numbered AS (
    SELECT line_id, src, unnest(items) AS item, unnest(range(1, len(items) + 1)) AS i FROM valid
), parsed AS (
    SELECT line_id, src, i,
        CAST(coalesce(nullif(regexp_extract(item, '(?:''(-?[0-9]+)''|"(-?[0-9]+)"|(-?[0-9]+)) *: *(-?[0-9]+)', 1), ''), nullif(regexp_extract(item, '(?:''(-?[0-9]+)''|"(-?[0-9]+)"|(-?[0-9]+)) *: *(-?[0-9]+)', 2), ''),
            regexp_extract(item, '(?:''(-?[0-9]+)''|"(-?[0-9]+)"|(-?[0-9]+)) *: *(-?[0-9]+)', 3)) AS BIGINT) AS dst,
        CAST(regexp_extract(item, '(?:''(-?[0-9]+)''|"(-?[0-9]+)"|(-?[0-9]+)) *: *(-?[0-9]+)', 4) AS BIGINT) AS weight
    FROM numbered
), kept AS (
    SELECT line_id, src, dst, weight FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id, dst ORDER BY i DESC) AS last FROM parsed
    ) WHERE last = 1
), entries AS (
    SELECT line_id, src, dst, weight FROM kept
    UNION ALL
    SELECT line_id, src, NULL, NULL FROM valid WHERE len(items) = 0
), edges AS (
    SELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight FROM entries WHERE dst IS NOT NULL GROUP BY src, dst
), verts AS (
    SELECT src AS id FROM entries UNION SELECT dst FROM entries WHERE dst IS NOT NULL
), q AS (
    SELECT e.src, e.dst, CAST(e.weight AS DOUBLE) / o.out_w AS p
    FROM edges e JOIN (SELECT src, sum(weight) AS out_w FROM edges GROUP BY src) o USING (src)
), sums AS (SELECT src, sum(p) AS s FROM q GROUP BY src)
SELECT id, coalesce(s, 0.0) AS row_sum, abs(coalesce(s, 0.0) - 1.0) <= 1e-9 AS ok FROM verts LEFT JOIN sums ON sums.src = verts.id
