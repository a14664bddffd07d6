WITH parts AS (
    SELECT line_id, line,
        length(line) - length(replace(line, chr(9), '')) AS n_tabs,
        split_part(line, chr(9), 1) AS k, split_part(line, chr(9), 2) AS v
    FROM json_lines
), checked AS (
    SELECT line_id, k, v, (n_tabs = 1 AND json_valid(k) AND json_valid(v)) AS valid FROM parts
)
SELECT line_id, valid,
    CASE WHEN valid THEN CASE json_type(k) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS key_type,
    CASE WHEN valid THEN CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS value_type,
    CASE WHEN valid AND json_type(v) = 'OBJECT' AND json_type(v, '$.word') = 'VARCHAR' THEN v ->> '$.word' END AS word,
    CASE WHEN valid AND json_type(v) = 'OBJECT' AND json_type(v, '$.count') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(v ->> '$.count' AS BIGINT) END AS cnt
FROM checked
