SELECT gold_table, year_month, city_id, state_id, category, hour, merchant_name, amount, tx_count,
       rank, category_tx_count, city_tx_total, category_share, avg_installments
FROM (SELECT 'q1' AS gold_table, purchase_total AS amount, sales_count AS tx_count, *
      FROM ${top_merchants}
      UNION ALL BY NAME
      SELECT 'q2' AS gold_table, avg_amount AS amount, * FROM ${average_sale}
      UNION ALL BY NAME
      SELECT 'q3' AS gold_table, total_sales AS amount, * FROM ${peak_hours}
      UNION ALL BY NAME
      SELECT 'q4' AS gold_table, * FROM ${merchant_popularity}
      UNION ALL BY NAME
      SELECT 'q5' AS gold_table, sales_amount AS amount, sales_count AS tx_count, *
      FROM ${sales_cells})
