WITH parsed AS (
    SELECT line_id, line,
        length(line) - length(replace(line, chr(9), '')) AS n_tabs,
        CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
        CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS value
    FROM count_lines
), trimmed AS (
    SELECT *, trim(key, ' ' || chr(9) || chr(13)) AS key_t, trim(value, ' ' || chr(9) || chr(13)) AS value_t
    FROM parsed
), checked AS (
    SELECT line_id, line, key, value, n_tabs,
        CASE WHEN regexp_full_match(key_t, '[0-9]+') THEN TRY_CAST(key_t AS BIGINT) END AS cnt,
        CASE WHEN value_t <> '' THEN value_t END AS word
    FROM trimmed
), records AS (
    SELECT line_id, line, key, value, cnt, word,
        (n_tabs = 1 AND cnt IS NOT NULL AND word IS NOT NULL) AS valid
    FROM checked
), valid AS (
    SELECT line_id, line, cnt, word FROM records WHERE valid
), totals AS (
    SELECT word, CAST(sum(cnt) AS BIGINT) AS total, count(*) AS n_lines FROM valid GROUP BY word
)
SELECT substr(word, 1, 1) AS label, row_number() OVER (PARTITION BY substr(word, 1, 1) ORDER BY word) AS pos, word, total FROM totals
