SELECT state_id,
       timezone('UTC', first_day) AS window_start,
       timezone('UTC', first_day + INTERVAL 7 DAY) AS window_end,
       count(*) AS tx_count,
       count(*) FILTER (category = 'Unknown category') AS missing_count,
       missing_count / tx_count AS missing_share
FROM (SELECT *, date_trunc('day', utc_time) - to_days(unnest(range(7))::INT) AS first_day
      FROM ${labelled_purchases}
      WHERE purchase_date IS NOT NULL)
GROUP BY state_id, first_day
HAVING missing_count >= 3 AND missing_count * 4 > tx_count
