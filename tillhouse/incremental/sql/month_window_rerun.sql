SELECT year_month,
       count(*) FILTER (received_at < TIMESTAMPTZ '2024-12-15 00:00:00Z') AS rows_before,
       count(*) AS rows_after,
       sum(purchase_amount)::DOUBLE AS sales_amount,
       rows_after > rows_before AS rebuilt
FROM ${named_purchases}
GROUP BY year_month
