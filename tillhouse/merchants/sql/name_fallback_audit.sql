SELECT merchant_id,
       CASE WHEN coalesce(merchant_id, '') = '' THEN 'no_id'
            WHEN listed_rows IS NULL THEN 'unlisted' ELSE 'unnamed' END AS reason,
       count(*) AS tx_count,
       sum(purchase_amount)::DOUBLE AS sales_amount,
       min(purchase_date) AS first_purchase,
       max(purchase_date) AS last_purchase
FROM card_transactions
LEFT JOIN ${smallest_names} USING (merchant_id)
WHERE merchant_name IS NULL
GROUP BY ALL
