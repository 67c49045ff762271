SELECT city_id, category,
       row_number() OVER (PARTITION BY city_id ORDER BY tx_count DESC, category)::INT AS rank,
       tx_count, category_share, category_share / overall_share AS lift
FROM (SELECT *, category_tx_count AS tx_count,
             sum(category_tx_count) OVER (PARTITION BY category) / sum(category_tx_count) OVER ()
                 AS overall_share
      FROM ${category_share})
WHERE category <> 'Unknown category'
QUALIFY rank <= 3
