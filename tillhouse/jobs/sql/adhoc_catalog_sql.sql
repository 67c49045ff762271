SELECT q.category, q.hour, rank, total_sales,
       count(*) AS tx_count, avg(is_installment) AS installment_share
FROM ${peak_hours} AS q
JOIN ${named_purchases} AS p ON q.category = p.category AND q.hour IS NOT DISTINCT FROM p.hour
GROUP BY ALL
