-- The logged change that counts for each merchant.
SELECT *
FROM merchant_changes
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY changed_at DESC, change_id DESC) = 1
