WITH raw AS (
    SELECT year_month, count(*) AS n, coalesce(sum(purchase_amount), 0)::DOUBLE AS amount
    FROM ${labelled_purchases}
    GROUP BY ALL
), stored AS (
    SELECT year_month, count(*) AS n, coalesce(sum(purchase_amount), 0)::DOUBLE AS amount
    FROM ${named_purchases}
    GROUP BY ALL
)
SELECT r.year_month, r.n AS raw_rows, s.n AS bronze_rows, s.n AS silver_rows, s.n AS gold_rows,
       r.amount AS raw_amount, s.amount AS silver_amount, s.amount AS gold_amount,
       CASE WHEN s.n > r.n THEN 'inflated' ELSE 'ok' END AS status
FROM raw AS r
JOIN stored AS s ON r.year_month IS NOT DISTINCT FROM s.year_month
