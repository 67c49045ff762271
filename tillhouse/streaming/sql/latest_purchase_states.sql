SELECT transaction_id, change_id, changed_at, false AS is_deleted, merchant_id, purchase_date,
       purchase_amount::DOUBLE AS purchase_amount, coalesce(installments, 0) AS installments,
       coalesce(category, 'Unknown category') AS category, city_id, state_id
FROM ${deciding_changes}
WHERE op <> 'delete'
UNION ALL BY NAME
SELECT transaction_id, change_id, changed_at, true AS is_deleted
FROM ${deciding_changes}
WHERE op = 'delete'
