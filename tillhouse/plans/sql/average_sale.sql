SELECT merchant_name, state_id, avg(purchase_amount) AS avg_amount
FROM ${named_purchases}
GROUP BY ALL
ORDER BY avg_amount DESC NULLS LAST
