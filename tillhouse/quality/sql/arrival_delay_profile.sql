SELECT year_month,
       count(*) AS tx_count,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_seconds,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_seconds,
       max(delay) AS max_seconds,
       count(*) FILTER (strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') > year_month)
           AS after_month_count,
       count(*) FILTER (delay < 0) AS early_count
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(purchase_date)) / 1e6)::BIGINT AS delay
      FROM ${labelled_purchases}
      WHERE purchase_date IS NOT NULL)
GROUP BY year_month
