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
nv AS MATERIALIZED (SELECT CAST(count(*) AS DOUBLE) AS n FROM verts),
dang AS MATERIALIZED (SELECT id FROM verts WHERE id NOT IN (SELECT src FROM edges)),
r0 AS MATERIALIZED (SELECT id, 1.0 / (SELECT n FROM nv) AS rank FROM verts),
r1 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r0 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r0 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r2 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r1 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r1 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r3 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r2 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r2 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r4 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r3 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r3 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r5 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r4 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r4 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r6 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r5 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r5 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r7 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r6 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r6 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r8 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r7 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r7 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r9 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r8 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r8 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r10 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r9 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r9 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r11 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r10 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r10 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r12 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r11 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r11 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r13 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r12 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r12 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r14 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r13 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r13 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r15 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r14 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r14 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r16 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r15 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r15 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r17 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r16 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r16 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r18 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r17 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r17 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r19 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r18 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r18 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
),
r20 AS MATERIALIZED (
    SELECT v.id, 0.15 / (SELECT n FROM nv) + 0.85 * (coalesce(s.inc, 0.0)
        + coalesce((SELECT sum(rank) FROM r19 WHERE id IN (SELECT id FROM dang)), 0.0) / (SELECT n FROM nv)) AS rank
    FROM verts v LEFT JOIN (
        SELECT q.dst AS id, sum(r.rank * q.p) AS inc FROM q JOIN r19 r ON r.id = q.src GROUP BY q.dst
    ) s USING (id)
)
SELECT id, rank FROM r20
