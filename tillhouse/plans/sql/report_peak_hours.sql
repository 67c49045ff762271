SELECT category, hour,
       try_cast(sum(purchase_amount) AS DECIMAL(20, 2)) AS total_sales,
       row_number() OVER (PARTITION BY category
                          ORDER BY total_sales DESC NULLS LAST, hour NULLS LAST)::INT AS rank
FROM ${named_purchases}
GROUP BY category, hour
QUALIFY rank <= 3
