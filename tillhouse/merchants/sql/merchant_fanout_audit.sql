SELECT merchant_id, listed_rows, name_count AS distinct_names,
       count(transaction_id) AS tx_count,
       count(transaction_id) * (listed_rows - 1) AS extra_rows,
       (coalesce(sum(purchase_amount), 0) * (listed_rows - 1))::DOUBLE AS extra_amount
FROM ${smallest_names}
LEFT JOIN card_transactions USING (merchant_id)
WHERE listed_rows > 1
GROUP BY merchant_id, listed_rows, name_count
