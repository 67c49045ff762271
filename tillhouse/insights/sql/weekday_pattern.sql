WITH dated AS (FROM ${labelled_purchases} WHERE purchase_date IS NOT NULL),
grid AS (
    SELECT category, unnest((SELECT list(DISTINCT utc_time::DATE) FROM dated)) AS day
    FROM (SELECT DISTINCT category FROM dated)
), means AS (
    SELECT grid.category, isodow(day)::INT AS day_of_week,
           (coalesce(sum(purchase_amount), 0) * 100)::BIGINT / count(DISTINCT day) AS cents
    FROM grid
    LEFT JOIN dated ON dated.category = grid.category AND utc_time::DATE = day
    GROUP BY ALL
)
SELECT category, day_of_week, cents / 100 AS avg_sales,
       if(avg(cents) OVER week > 0, cents / avg(cents) OVER week, NULL) AS seasonal_index,
       row_number() OVER (week ORDER BY cents DESC, day_of_week) = 1 AS is_peak
FROM means
WINDOW week AS (PARTITION BY category)
