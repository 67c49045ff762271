WITH lines AS (
    SELECT DISTINCT file_id, received_at,
           struct_pack(line_no, transaction_id, merchant_id, purchase_date, purchase_amount,
                       installments, category, city_id, state_id) AS line
    FROM transaction_feed
), files AS (
    SELECT file_id, count(*) AS line_count, max(received_at) AS arrived_at,
           list(line ORDER BY line.line_no) AS content
    FROM lines
    GROUP BY file_id
)
SELECT file_id, line_count, arrived_at,
       first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS original_file_id
FROM files
QUALIFY file_id <> original_file_id
