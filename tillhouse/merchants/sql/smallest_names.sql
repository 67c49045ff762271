-- One row per listed id with its smallest name.
SELECT merchant_id, min(merchant_name) AS merchant_name,
       count(DISTINCT merchant_name) AS name_count, count(*) AS listed_rows
FROM ${listed_merchants}
GROUP BY merchant_id
