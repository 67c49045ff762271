WITH ranking AS (FROM ${merchant_ranking} WHERE year_month IS NOT NULL)
SELECT r.* EXCLUDE (sales_count), p.rank AS previous_rank, p.purchase_total AS previous_total,
       p.rank - r.rank AS places_gained
FROM ranking AS r
LEFT JOIN ranking AS p
  ON p.city_id IS NOT DISTINCT FROM r.city_id
 AND p.merchant_name IS NOT DISTINCT FROM r.merchant_name
 AND strptime(p.year_month, '%Y-%m') + INTERVAL 1 MONTH = strptime(r.year_month, '%Y-%m')
WHERE r.rank <= 5
