SELECT line_id, line FROM count_lines
ORDER BY CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT), line_id LIMIT 1000
