SELECT line FROM count_lines
