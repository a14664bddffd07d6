WITH words AS (
    SELECT unnest(regexp_extract_all(lower(body), '\p{L}+')) AS word FROM passages WHERE body IS NOT NULL
), counts AS (
    SELECT word, count(*) AS cnt FROM words GROUP BY word
)
SELECT CAST(CASE WHEN cnt > 20 THEN 0 WHEN cnt > 10 THEN 1 ELSE 2 END AS INTEGER) AS bucket,
    row_number() OVER (ORDER BY cnt DESC, word) AS pos, word, cnt FROM counts
