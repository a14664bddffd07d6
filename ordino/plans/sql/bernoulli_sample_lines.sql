SELECT line_id, line FROM count_lines
WHERE CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) < 0.001 * 4294967296
