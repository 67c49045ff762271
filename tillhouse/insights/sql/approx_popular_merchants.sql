SELECT city_id, merchant_id, count(*) AS tx_estimate,
       sum(count(*)) OVER (PARTITION BY city_id)::BIGINT AS city_tx_total
FROM card_transactions
WHERE city_id IS NOT NULL AND merchant_id IS NOT NULL
GROUP BY city_id, merchant_id
QUALIFY tx_estimate * 50 >= city_tx_total
