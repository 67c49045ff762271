-- The typed feed line that counts for each purchase.
SELECT * EXCLUDE (raw)
FROM ${typed_feed}
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
