-- All merchants of each month and city, ranked by their sales.
SELECT year_month, city_id, merchant_name,
       sum(purchase_amount)::DOUBLE AS purchase_total,
       count(*) AS sales_count,
       row_number() OVER (PARTITION BY year_month, city_id
                          ORDER BY sum(purchase_amount) DESC NULLS LAST,
                                   merchant_name NULLS LAST)::INT AS rank
FROM ${named_purchases}
GROUP BY year_month, city_id, merchant_name
