SELECT city_id, sum(purchase_amount)::DECIMAL(30, 2) AS total_sales
FROM ${named_purchases}
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, city_id NULLS LAST
LIMIT 5
