WITH located AS (FROM ${labelled_purchases} WHERE city_id IS NOT NULL),
merchant_shares AS (
    SELECT city_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share,
           row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC) AS place
    FROM located
    WHERE merchant_id IS NOT NULL
    GROUP BY city_id, merchant_id
), category_shares AS (
    SELECT city_id, count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share
    FROM located
    GROUP BY city_id, category
)
SELECT * REPLACE (coalesce(merchant_count, 0) AS merchant_count)
FROM (SELECT city_id, count(*) AS tx_count, sum(purchase_amount)::DOUBLE AS sales_amount,
             avg(purchase_amount) AS avg_amount
      FROM located
      GROUP BY ALL)
LEFT JOIN (SELECT city_id, count(*) AS merchant_count, avg(n) AS tx_per_merchant,
                  fsum(share) FILTER (place <= 5) AS top5_share,
                  fsum(share * share) AS concentration
           FROM merchant_shares
           GROUP BY ALL) USING (city_id)
JOIN (SELECT city_id, 0 - fsum(share * ln(share)) AS category_entropy
      FROM category_shares
      GROUP BY ALL) USING (city_id)
