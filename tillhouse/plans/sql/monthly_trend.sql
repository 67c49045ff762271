SELECT year_month, sum(purchase_amount)::DECIMAL(30, 2) AS sales_amount
FROM ${named_purchases}
GROUP BY ALL
ORDER BY year_month NULLS FIRST
