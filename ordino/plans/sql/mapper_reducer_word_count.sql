WITH tokens AS (
    SELECT unnest(regexp_split_to_array(body, '[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS token
    FROM passages WHERE body IS NOT NULL
)
SELECT token, count(*) AS cnt FROM tokens WHERE token <> '' GROUP BY token
