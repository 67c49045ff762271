SELECT * EXCLUDE (raw) REPLACE (purchase_amount::DOUBLE AS purchase_amount,
                                coalesce(installments, 0) AS installments,
                                coalesce(category, 'Unknown category') AS category)
FROM ${typed_feed}
