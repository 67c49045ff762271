WITH marked AS (
    SELECT *, epoch_us(purchase_date) - lag(epoch_us(purchase_date))
                  OVER (PARTITION BY merchant_id ORDER BY purchase_date) > 4 * 3600e6 AS after_pause
    FROM card_transactions
    WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL
)
SELECT merchant_id, min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
       count(*) AS tx_count, sum(purchase_amount)::DOUBLE AS sales_amount
FROM (SELECT *, count(*) FILTER (after_pause)
                    OVER (PARTITION BY merchant_id ORDER BY purchase_date) AS session_no
      FROM marked)
GROUP BY merchant_id, session_no
