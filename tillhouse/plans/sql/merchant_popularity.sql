SELECT *
FROM (SELECT city_id, category, merchant_name, count(*) AS tx_count
      FROM ${named_purchases}
      GROUP BY ALL)
LEFT JOIN ${category_share} USING (city_id, category)
