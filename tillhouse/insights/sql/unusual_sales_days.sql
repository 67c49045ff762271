WITH counts AS (
    SELECT city_id, utc_time::DATE AS sales_day, count(*) AS n
    FROM ${labelled_purchases}
    WHERE city_id IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT city_id, sales_day, coalesce(n, 0) AS tx_count,
           sum(tx_count) OVER baseline AS total,
           sum(tx_count * tx_count) OVER baseline AS squares
    FROM (SELECT city_id, unnest(generate_series(
                     min(sales_day), max(sales_day), INTERVAL 1 DAY))::DATE AS sales_day
          FROM counts
          GROUP BY city_id)
    LEFT JOIN counts USING (city_id, sales_day)
    WINDOW baseline AS (PARTITION BY city_id ORDER BY sales_day
                        ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER baseline = 28
)
SELECT city_id, sales_day, tx_count, total / 28 AS baseline_mean,
       sqrt(28 * squares - total * total) / 28 AS baseline_stddev,
       if(28 * tx_count > total, 'spike', 'drop') AS direction
FROM judged
WHERE abs(28 * tx_count - total) >= 3 * 28
  AND (28 * tx_count - total) * (28 * tx_count - total) > 9 * (28 * squares - total * total)
