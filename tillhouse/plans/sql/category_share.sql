SELECT city_id, category,
       count(*) AS category_tx_count,
       sum(count(*)) OVER (PARTITION BY city_id)::BIGINT AS city_tx_total,
       category_tx_count / city_tx_total AS category_share
FROM ${named_purchases}
WHERE city_id IS NOT NULL
GROUP BY city_id, category
