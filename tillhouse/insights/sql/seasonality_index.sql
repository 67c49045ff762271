WITH dated AS (FROM ${labelled_purchases} WHERE purchase_date IS NOT NULL),
grid AS (
    SELECT category, unnest((SELECT list(DISTINCT year_month) FROM dated)) AS year_month
    FROM (SELECT DISTINCT category FROM dated)
), means AS (
    SELECT category, right(year_month, 2)::INT AS month_of_year,
           (coalesce(sum(purchase_amount), 0) * 100)::BIGINT / count(DISTINCT year_month) AS cents
    FROM grid
    LEFT JOIN dated USING (category, year_month)
    GROUP BY ALL
)
SELECT category, month_of_year, cents / 100 AS avg_sales,
       if(avg(cents) OVER year > 0, cents / avg(cents) OVER year, NULL) AS seasonal_index,
       row_number() OVER (year ORDER BY cents DESC, month_of_year) = 1 AS is_peak
FROM means
WINDOW year AS (PARTITION BY category)
