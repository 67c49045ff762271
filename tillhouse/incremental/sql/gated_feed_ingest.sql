WITH lines AS (
    SELECT file_id, line_no, transaction_id, received_at, merchant_id, purchase_amount,
           count(*) AS copies
    FROM ${typed_feed}
    GROUP BY ALL
), checked AS (
    SELECT lines.*,
           CASE WHEN status IN ('unregistered', 'short', 'over') THEN 'held_delivery'
                WHEN file_id IN (SELECT file_id FROM ${schema_contract_check} WHERE blocking)
                THEN 'held_schema'
                WHEN NOT accepted THEN 'quarantined' END AS fault
    FROM lines
    JOIN ${delivery_reconciliation} USING (file_id)
    JOIN (SELECT DISTINCT file_id, line_no, accepted FROM ${feed_quarantine}) USING (file_id, line_no)
), decided AS (
    SELECT *, fault IS NULL AND row_number() OVER (
        PARTITION BY transaction_id, fault ORDER BY received_at DESC, file_id DESC, line_no DESC
    ) = 1 AS loaded
    FROM checked
)
SELECT file_id, line_no, transaction_id, copies,
       coalesce(fault, if(loaded, 'loaded', 'superseded')) AS outcome,
       if(loaded, coalesce(listed_rows, 1), 0) AS silver_rows,
       if(loaded, purchase_amount * coalesce(listed_rows, 1), NULL)::DOUBLE AS silver_amount
FROM decided
LEFT JOIN (SELECT merchant_id, count(*) AS listed_rows FROM ${listed_merchants} GROUP BY ALL)
    USING (merchant_id)
