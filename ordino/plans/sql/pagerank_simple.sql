WITH toks AS (
    SELECT line_id, regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS t FROM edge_lines
), links AS (
    SELECT line_id, t[1] AS src, t[2] AS dst FROM toks
    WHERE len(t) >= 2 AND t[1] <> '' AND NOT starts_with(t[1], '#')
), simple AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst
), adj AS (
    SELECT a AS src, b AS dst FROM simple UNION ALL SELECT b, a FROM simple
),
dl AS MATERIALIZED (SELECT DISTINCT src, dst FROM links),
lq AS MATERIALIZED (SELECT dl.src, dl.dst, 1.0 / o.c AS p FROM dl JOIN (SELECT src, count(*) AS c FROM dl GROUP BY src) o USING (src)),
r0 AS MATERIALIZED (SELECT DISTINCT src AS id, CAST(1.0 AS DOUBLE) AS rank FROM dl),
r1 AS MATERIALIZED (
    SELECT lq.dst AS id, 0.15 + 0.85 * sum(r.rank * lq.p) AS rank FROM lq JOIN r0 r ON r.id = lq.src GROUP BY lq.dst
),
r2 AS MATERIALIZED (
    SELECT lq.dst AS id, 0.15 + 0.85 * sum(r.rank * lq.p) AS rank FROM lq JOIN r1 r ON r.id = lq.src GROUP BY lq.dst
),
r3 AS MATERIALIZED (
    SELECT lq.dst AS id, 0.15 + 0.85 * sum(r.rank * lq.p) AS rank FROM lq JOIN r2 r ON r.id = lq.src GROUP BY lq.dst
),
r4 AS MATERIALIZED (
    SELECT lq.dst AS id, 0.15 + 0.85 * sum(r.rank * lq.p) AS rank FROM lq JOIN r3 r ON r.id = lq.src GROUP BY lq.dst
),
r5 AS MATERIALIZED (
    SELECT lq.dst AS id, 0.15 + 0.85 * sum(r.rank * lq.p) AS rank FROM lq JOIN r4 r ON r.id = lq.src GROUP BY lq.dst
),
r6 AS MATERIALIZED (
    SELECT lq.dst AS id, 0.15 + 0.85 * sum(r.rank * lq.p) AS rank FROM lq JOIN r5 r ON r.id = lq.src GROUP BY lq.dst
),
r7 AS MATERIALIZED (
    SELECT lq.dst AS id, 0.15 + 0.85 * sum(r.rank * lq.p) AS rank FROM lq JOIN r6 r ON r.id = lq.src GROUP BY lq.dst
),
r8 AS MATERIALIZED (
    SELECT lq.dst AS id, 0.15 + 0.85 * sum(r.rank * lq.p) AS rank FROM lq JOIN r7 r ON r.id = lq.src GROUP BY lq.dst
),
r9 AS MATERIALIZED (
    SELECT lq.dst AS id, 0.15 + 0.85 * sum(r.rank * lq.p) AS rank FROM lq JOIN r8 r ON r.id = lq.src GROUP BY lq.dst
),
r10 AS MATERIALIZED (
    SELECT lq.dst AS id, 0.15 + 0.85 * sum(r.rank * lq.p) AS rank FROM lq JOIN r9 r ON r.id = lq.src GROUP BY lq.dst
)
SELECT id, rank FROM r10
