WITH located AS (
    SELECT unnest([year_month, 'all']) AS period, city_id, category
    FROM ${labelled_purchases}
    WHERE city_id IS NOT NULL
), cells AS (
    SELECT period, city_id, category, coalesce(seen, 0) AS observed,
           of_city::DOUBLE * of_category / sum(seen) OVER (PARTITION BY period) AS expected
    FROM (SELECT period, city_id, count(*) AS of_city FROM located GROUP BY ALL)
    JOIN (SELECT period, category, count(*) AS of_category FROM located GROUP BY ALL) USING (period)
    LEFT JOIN (SELECT *, count(*) AS seen FROM located GROUP BY ALL)
        USING (period, city_id, category)
)
SELECT period,
       sum(observed)::BIGINT AS tx_count,
       count(DISTINCT city_id) AS city_count,
       count(DISTINCT category) AS category_count,
       fsum((observed - expected) ** 2 / expected) AS chi_square,
       (city_count - 1) * (category_count - 1) AS degrees_of_freedom,
       sqrt(chi_square / nullif(tx_count * (least(city_count, category_count) - 1), 0)) AS cramers_v
FROM cells
GROUP BY period
