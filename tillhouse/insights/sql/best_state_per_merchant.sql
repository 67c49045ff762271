SELECT merchant_name, state_id, cents / n / 100 AS avg_amount, n AS tx_count,
       count(*) OVER merchant AS state_count,
       sum(cents) OVER merchant / sum(n) OVER merchant / 100 AS overall_avg_amount
FROM (SELECT merchant_name, state_id, (sum(purchase_amount) * 100)::BIGINT AS cents, count(*) AS n
      FROM ${named_purchases}
      WHERE state_id IS NOT NULL AND purchase_amount IS NOT NULL
      GROUP BY ALL)
WINDOW merchant AS (PARTITION BY merchant_name)
QUALIFY row_number() OVER (merchant ORDER BY cents / n DESC, state_id) = 1
