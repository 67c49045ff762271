WITH listed AS (
    SELECT lower(trim(merchant_id, ' ')) AS plain, min(merchant_id) AS listed_id
    FROM ${listed_merchants}
    GROUP BY ALL
    HAVING count(DISTINCT merchant_id) = 1 AND plain <> ''
)
SELECT merchant_id, listed_id, count(*) AS tx_count, sum(purchase_amount)::DOUBLE AS sales_amount
FROM card_transactions
JOIN listed ON plain = lower(trim(merchant_id, ' '))
WHERE merchant_id <> listed_id
GROUP BY ALL
