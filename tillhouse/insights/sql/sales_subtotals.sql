SELECT CASE grouping(state_id, city_id, category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS grain,
       state_id, city_id, category,
       count(*) AS tx_count,
       sum(purchase_amount)::DOUBLE AS sales_amount,
       count(DISTINCT merchant_id) AS merchant_count
FROM ${labelled_purchases}
GROUP BY ROLLUP (state_id, city_id, category)
