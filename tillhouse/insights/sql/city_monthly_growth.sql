WITH totals AS (
    SELECT city_id, date_trunc('month', utc_time) AS month, sum(purchase_amount) AS amount
    FROM ${labelled_purchases}
    WHERE city_id IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT city_id, month, coalesce(amount, 0) AS sales,
           lag(sales) OVER in_time AS last_month, lag(sales, 12) OVER in_time AS last_year,
           avg(sales) OVER (in_time ROWS 2 PRECEDING) AS trailing_avg
    FROM (SELECT city_id, unnest(generate_series(
                     min(month), (SELECT max(month) FROM totals), INTERVAL 1 MONTH)) AS month
          FROM totals
          GROUP BY city_id)
    LEFT JOIN totals USING (city_id, month)
    WINDOW in_time AS (PARTITION BY city_id ORDER BY month)
)
SELECT city_id, strftime(month, '%Y-%m') AS year_month, sales::DOUBLE AS sales_amount,
       if(last_month > 0, (sales - last_month)::DOUBLE / last_month::DOUBLE, NULL) AS month_growth,
       if(last_year > 0, (sales - last_year)::DOUBLE / last_year::DOUBLE, NULL) AS year_growth,
       trailing_avg
FROM months
