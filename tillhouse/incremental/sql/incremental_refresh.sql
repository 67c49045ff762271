WITH merged AS (
    SELECT *
    FROM card_transactions
    WHERE transaction_id NOT IN (SELECT transaction_id FROM transaction_feed)
    UNION ALL BY NAME
    SELECT * FROM ${latest_feed_lines}
)
SELECT * FROM (WITH card_transactions AS (FROM merged) FROM ${layer_totals})
