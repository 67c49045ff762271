SELECT timezone('UTC', date_trunc('hour', utc_time)) AS window_start, category,
       count(*) FILTER (NOT late) AS sales_count,
       (sum(purchase_amount) FILTER (NOT late))::DOUBLE AS sales_amount,
       count(*) FILTER (late) AS late_count
FROM (SELECT *, epoch_us(received_at) - epoch_us(purchase_date) > 72 * 3600e6 AS late
      FROM ${labelled_purchases}
      WHERE purchase_date IS NOT NULL)
GROUP BY ALL
