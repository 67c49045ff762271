SELECT city_id, category, year_month, hour,
       sum(purchase_amount)::DOUBLE AS sales_amount,
       count(*) AS sales_count,
       avg(installments) AS avg_installments
FROM ${named_purchases}
GROUP BY ALL
