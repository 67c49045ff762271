-- The history with all logged changes applied.
SELECT * EXCLUDE (received_at, memo)
FROM card_transactions
WHERE transaction_id NOT IN (SELECT transaction_id FROM transaction_changes)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at) FROM ${deciding_changes} WHERE op <> 'delete'
