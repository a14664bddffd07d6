WITH words AS (
    SELECT unnest(regexp_extract_all(lower(body), '\p{L}+')) AS word FROM passages WHERE body IS NOT NULL
), counts AS (
    SELECT word, count(*) AS cnt FROM words GROUP BY word
), b AS (
    SELECT CASE WHEN cnt > 20 THEN 0 WHEN cnt > 10 THEN 1 ELSE 2 END AS bucket, cnt FROM counts
)
SELECT CAST(i AS INTEGER) AS bucket, count(b.cnt) AS n, min(b.cnt) AS min_key, max(b.cnt) AS max_key,
    count(b.cnt) / (SELECT CAST(greatest(count(*), 1) AS DOUBLE) FROM counts) AS share
FROM range(3) t(i) LEFT JOIN b ON b.bucket = t.i GROUP BY i
