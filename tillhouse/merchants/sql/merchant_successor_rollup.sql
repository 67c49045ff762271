WITH RECURSIVE links AS (
    SELECT merchant_id AS taken, successor_id FROM ${last_merchant_changes} WHERE successor_id <> ''
), sellers AS (
    SELECT merchant_id, coalesce(sum(purchase_amount), 0) AS sales
    FROM card_transactions
    WHERE merchant_id IS NOT NULL
    GROUP BY ALL
), walks(merchant_id, place, passed) AS (
    SELECT merchant_id, merchant_id, []::VARCHAR[] FROM sellers
    UNION ALL
    SELECT merchant_id, successor_id, list_append(passed, place)
    FROM walks
    JOIN links ON taken = place
    WHERE NOT list_contains(passed, place)
)
SELECT merchant_id, coalesce(place, merchant_id) AS final_id, len(passed)::INT AS hops,
       place IS NULL AS in_cycle, sales::DOUBLE AS own_sales,
       sum(sales) OVER (PARTITION BY final_id)::DOUBLE AS final_sales
FROM sellers
LEFT JOIN (FROM walks WHERE place NOT IN (SELECT taken FROM links)) USING (merchant_id)
