SELECT q.year_month, q.city_id, merchant_name, rank, purchase_total, city_total, city_tx_count,
       purchase_total / nullif(city_total, 0) AS sales_share
FROM ${top_merchants} AS q
JOIN (SELECT year_month, city_id,
             sum(purchase_amount)::DOUBLE AS city_total, count(*) AS city_tx_count
      FROM ${named_purchases}
      GROUP BY ALL) AS c
  ON q.year_month IS NOT DISTINCT FROM c.year_month AND q.city_id IS NOT DISTINCT FROM c.city_id
