SELECT merchant_id,
       if(c.op IS NULL, m.merchant_name, nullif(c.merchant_name, '')) AS merchant_name,
       CASE WHEN c.op IS NULL THEN 'kept' WHEN m.listed_rows > 0 THEN 'updated'
            ELSE 'inserted' END AS origin,
       c.change_id AS last_change_id
FROM ${smallest_names} AS m
FULL JOIN ${last_merchant_changes} AS c USING (merchant_id)
WHERE merchant_id <> '' AND c.op IS DISTINCT FROM 'delete'
