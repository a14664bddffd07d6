SELECT line_id, line AS value FROM count_lines
