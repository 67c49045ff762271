WITH monthly AS (
    SELECT state_id, year_month,
           count(*) AS tx_count,
           count(*) FILTER (category = 'Unknown category') AS missing_count,
           missing_count / tx_count AS missing_share,
           coalesce(sum(purchase_amount) FILTER (category = 'Unknown category'), 0)::DOUBLE
               AS missing_amount
    FROM ${labelled_purchases}
    GROUP BY state_id, year_month
)
SELECT m.*, p.missing_share AS previous_share
FROM monthly AS m
LEFT JOIN monthly AS p
  ON p.state_id IS NOT DISTINCT FROM m.state_id
 AND strptime(p.year_month, '%Y-%m') + INTERVAL 1 MONTH = strptime(m.year_month, '%Y-%m')
