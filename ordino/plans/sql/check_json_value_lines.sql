SELECT line_id, json_valid(line) AS ok,
    CASE WHEN json_valid(line) THEN CASE json_type(line) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS kind
FROM json_lines
