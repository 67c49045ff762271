SELECT merchant_name,
       count(*) AS id_count,
       sum(n)::BIGINT AS tx_count,
       sum(amount)::DOUBLE AS sales_amount,
       first(merchant_id ORDER BY n DESC, merchant_id) AS main_merchant_id,
       max(n) / sum(n) AS main_share
FROM (SELECT merchant_name, merchant_id, count(*) AS n, sum(purchase_amount) AS amount
      FROM ${named_purchases}
      GROUP BY ALL)
GROUP BY merchant_name
HAVING count(*) > 1
