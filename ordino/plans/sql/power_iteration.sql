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
),
x0 AS MATERIALIZED (SELECT CAST(7 AS BIGINT) AS id, CAST(1.0 AS DOUBLE) AS p),
x1 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x0 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x2 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x1 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x3 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x2 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x4 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x3 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x5 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x4 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x6 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x5 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x7 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x6 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x8 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x7 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x9 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x8 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x10 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x9 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x11 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x10 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x12 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x11 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x13 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x12 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x14 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x13 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x15 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x14 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x16 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x15 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x17 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x16 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x18 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x17 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x19 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x18 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
),
x20 AS MATERIALIZED (
    SELECT q.dst AS id, sum(x.p * q.p) AS p FROM q JOIN x19 x ON x.id = q.src GROUP BY q.dst HAVING sum(x.p * q.p) > 0
)
SELECT CAST(20 AS INTEGER) AS step, id, p FROM x20
