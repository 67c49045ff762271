-- Row count and control total of each dataset that a refresh stores.
SELECT unnest(['bronze', 'silver']) AS dataset,
       count(*) AS row_count,
       sum(purchase_amount)::DOUBLE AS measure_total
FROM ${named_purchases}
UNION ALL SELECT 'q1', count(*), fsum(purchase_total) FROM ${top_merchants}
UNION ALL SELECT 'q2', count(*), fsum(avg_amount) FROM ${average_sale}
UNION ALL SELECT 'q3', count(*), fsum(total_sales) FROM ${peak_hours}
UNION ALL SELECT 'q4', count(*), fsum(tx_count) FROM ${merchant_popularity}
UNION ALL SELECT 'q5', count(*), fsum(sales_amount) FROM ${sales_cells}
