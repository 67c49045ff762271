SELECT hour(utc_time)::INT AS hour_int,
       count(*) AS total_sales_count,
       sum(purchase_amount)::DECIMAL(30, 2) AS total_sales_amount
FROM ${named_purchases}
GROUP BY ALL
ORDER BY hour_int NULLS FIRST
