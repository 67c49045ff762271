SELECT city_id, category, year_month, hour,
       try_cast(sum(purchase_amount) AS DECIMAL(20, 2)) AS sales_amount,
       count(*) AS sales_count,
       sign(sum(installments)) * ((200 * abs(sum(installments)) + count(*)) // (2 * count(*))) / 100
           AS avg_installments
FROM ${named_purchases}
GROUP BY ALL
