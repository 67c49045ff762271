-- The logged change that counts for each purchase.
SELECT *
FROM transaction_changes
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, change_id DESC) = 1
