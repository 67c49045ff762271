SELECT *
FROM ${merchant_popularity}
ORDER BY tx_count DESC, city_id NULLS FIRST, category_share DESC NULLS LAST
