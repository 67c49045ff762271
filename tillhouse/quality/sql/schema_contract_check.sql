WITH required AS (
    SELECT file_id, true AS is_required,
           unnest(['transaction_id', 'merchant_id', 'purchase_date', 'purchase_amount',
                   'installments', 'category', 'city_id', 'state_id']) AS column_name
    FROM feed_files
), declared AS (
    SELECT file_id, column_name, count(*) AS mentions, bool_or(CASE
        WHEN column_name IN ('merchant_id', 'category') THEN data_type = 'string'
        WHEN column_name = 'purchase_date' THEN data_type IN ('string', 'timestamp')
        WHEN column_name IN ('purchase_amount', 'installments')
            THEN data_type IN ('string', 'int', 'bigint', 'float', 'double')
                 OR starts_with(data_type, 'decimal')
        ELSE data_type IN ('int', 'bigint') END) AS fits
    FROM ${declared_entries}
    GROUP BY ALL
)
SELECT file_id, column_name,
       CASE WHEN mentions > 1 THEN 'repeated'
            WHEN mentions IS NULL THEN 'missing'
            WHEN is_required IS NULL THEN 'extra'
            WHEN fits IS NOT true THEN 'wrong_type' END AS finding,
       finding <> 'extra' AS blocking
FROM required
FULL JOIN declared USING (file_id, column_name)
WHERE finding IS NOT NULL
