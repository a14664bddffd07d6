WITH parts AS (
    SELECT line_id, line,
        length(line) - length(replace(line, chr(9), '')) AS n_tabs,
        split_part(line, chr(9), 1) AS k, split_part(line, chr(9), 2) AS v
    FROM json_lines
), checked AS (
    SELECT line_id, k, v, (n_tabs = 1 AND json_valid(k) AND json_valid(v)) AS valid FROM parts
), triples AS (
    SELECT line_id, k FROM checked
    WHERE valid AND json_type(k) = 'ARRAY' AND json_array_length(k) = 3
        AND json_type(k, '$[0]') IN ('BIGINT', 'UBIGINT')
        AND json_type(k, '$[1]') IN ('BIGINT', 'UBIGINT')
        AND json_type(k, '$[2]') IN ('BIGINT', 'UBIGINT')
), dated AS (
    SELECT line_id, CAST(k ->> '$[0]' AS BIGINT) AS m, CAST(k ->> '$[1]' AS BIGINT) AS d, CAST(k ->> '$[2]' AS BIGINT) AS y
    FROM triples
), real AS (
    SELECT line_id, try(make_date(y, m, d)) AS day_key FROM dated
    WHERE m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31 AND y BETWEEN 1 AND 9999
)
SELECT row_number() OVER (ORDER BY day_key, line_id) AS pos, day_key, line_id
FROM real WHERE day_key IS NOT NULL
