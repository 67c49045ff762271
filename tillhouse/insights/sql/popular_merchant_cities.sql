WITH popular AS (
    SELECT merchant_name, count(*) AS merchant_tx_total,
           row_number() OVER (ORDER BY count(*) DESC, merchant_name)::INT AS popularity_rank
    FROM ${named_purchases}
    WHERE merchant_name IS NOT NULL
    GROUP BY merchant_name
    QUALIFY popularity_rank <= 40
)
SELECT merchant_name, popularity_rank, merchant_tx_total, city_id,
       count(*) AS tx_count, count(*) / merchant_tx_total AS city_share,
       row_number() OVER (PARTITION BY merchant_name
                          ORDER BY count(*) DESC, city_id NULLS LAST)::INT AS city_rank
FROM ${named_purchases}
JOIN popular USING (merchant_name)
GROUP BY merchant_name, popularity_rank, merchant_tx_total, city_id
