WITH changed AS (
    SELECT merchant_id, merchant_name FROM merchants ANTI JOIN merchant_changes USING (merchant_id)
    UNION ALL
    SELECT merchant_id, merchant_name FROM ${last_merchant_changes} WHERE op <> 'delete'
)
SELECT * FROM (WITH merchants AS (FROM changed) FROM ${gold_publish})
