SELECT transaction_id, t.merchant_id, purchase_date,
       coalesce(if(c.change_id IS NULL, m.merchant_name, nullif(c.merchant_name, '')),
                t.merchant_id)
           AS merchant_name,
       c.change_id
FROM (SELECT *, row_number() OVER () AS row_no FROM card_transactions) AS t
LEFT JOIN ${smallest_names} AS m ON m.merchant_id = t.merchant_id
LEFT JOIN (FROM merchant_changes WHERE op <> 'delete' AND merchant_id <> '') AS c
  ON c.merchant_id = t.merchant_id AND c.changed_at <= t.purchase_date
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY c.changed_at DESC, c.change_id DESC) = 1
