WITH names AS (
    SELECT merchant_name, plain, count(*) AS n
    FROM ${plain_names}
    WHERE plain IS NOT NULL
    GROUP BY ALL
), shortened AS (
    SELECT plain, position, left(plain, position - 1) || substr(plain, position + 1) AS rest
    FROM (SELECT DISTINCT plain, unnest(generate_series(1, length(plain))) AS position FROM names)
), related(one, other) AS (
    SELECT a.plain, b.plain FROM shortened AS a JOIN shortened AS b USING (position, rest)
    UNION SELECT plain, rest FROM shortened
    UNION SELECT rest, plain FROM shortened
)
SELECT a.merchant_name AS name_a, b.merchant_name AS name_b, (one <> other)::INT AS distance,
       a.n AS rows_a, b.n AS rows_b
FROM related
JOIN names AS a ON a.plain = one
JOIN names AS b ON b.plain = other
WHERE a.merchant_name < b.merchant_name
