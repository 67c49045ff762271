WITH RECURSIVE listed AS (
    SELECT DISTINCT merchant_id, plain FROM ${plain_names} WHERE merchant_id <> ''
), spokes AS (
    SELECT merchant_id, min(merchant_id) OVER (PARTITION BY plain) AS hub
    FROM listed
    WHERE plain IS NOT NULL
), links(one, other) AS (
    SELECT merchant_id, hub FROM spokes UNION SELECT hub, merchant_id FROM spokes
), reached(merchant_id, origin) AS (
    SELECT merchant_id, merchant_id FROM listed
    UNION
    SELECT other, origin FROM reached JOIN links ON one = merchant_id WHERE origin < other
), members AS (
    SELECT merchant_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT *
FROM members
JOIN (SELECT group_id, count(DISTINCT merchant_id) AS group_size,
             count(transaction_id) AS group_tx_count,
             coalesce(sum(purchase_amount), 0)::DOUBLE AS group_sales
      FROM members
      LEFT JOIN card_transactions USING (merchant_id)
      GROUP BY ALL) USING (group_id)
