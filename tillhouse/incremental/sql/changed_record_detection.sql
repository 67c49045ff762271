WITH compared AS (
    SELECT f.transaction_id, f.file_id, f.line_no,
           h.transaction_id IS NULL AS is_new,
           concat_ws(',',
               if(f.merchant_id IS DISTINCT FROM h.merchant_id, 'merchant_id', NULL),
               if(f.purchase_date IS DISTINCT FROM h.purchase_date, 'purchase_date', NULL),
               if(f.purchase_amount IS DISTINCT FROM h.purchase_amount, 'purchase_amount', NULL),
               if(coalesce(f.installments, 0) <> coalesce(h.installments, 0), 'installments', NULL),
               if(coalesce(f.category, 'Unknown category')
                      <> coalesce(h.category, 'Unknown category'), 'category', NULL),
               if(f.city_id IS DISTINCT FROM h.city_id, 'city_id', NULL),
               if(f.state_id IS DISTINCT FROM h.state_id, 'state_id', NULL)) AS differing
    FROM ${latest_feed_lines} AS f
    LEFT JOIN ${dedupe_transactions} AS h ON f.transaction_id = h.transaction_id
)
SELECT transaction_id, file_id, line_no,
       CASE WHEN is_new THEN 'new' WHEN differing = '' THEN 'unchanged'
            ELSE 'changed' END AS status,
       if(status = 'changed', differing, NULL) AS changed_columns
FROM compared
