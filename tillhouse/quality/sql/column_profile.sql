WITH frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (transaction_id, received_at, memo))::VARCHAR
          FROM card_transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        merchant_id, purchase_date, purchase_amount, installments, category, city_id, state_id))
    GROUP BY ALL
)
SELECT column_name,
       sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(trim(value, ' ') = '', n, 0))::BIGINT AS blank_count,
       sum(if(column_name IN ('purchase_amount', 'installments', 'city_id', 'state_id')
              AND starts_with(value, '-'), n, 0))::BIGINT AS negative_count,
       count(value) AS distinct_count,
       max(if(value IS NULL, 0, n)) AS top_count
FROM frequencies
GROUP BY column_name
