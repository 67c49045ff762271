WITH active AS (
    SELECT merchant_id, date_trunc('month', utc_time) AS month,
           min(month) OVER (PARTITION BY merchant_id) AS cohort,
           coalesce(sum(purchase_amount), 0) AS sales
    FROM ${labelled_purchases}
    WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY merchant_id, month
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, month)::INT AS month_age,
       cohort_size, count(*) AS active_merchants, count(*) / cohort_size AS active_share,
       sum(sales)::DOUBLE AS sales_amount, median(sales::DOUBLE) AS median_merchant_sales
FROM active
JOIN (SELECT cohort, count(DISTINCT merchant_id) AS cohort_size FROM active GROUP BY ALL)
    USING (cohort)
GROUP BY cohort, month, cohort_size
