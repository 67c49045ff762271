-- Every purchase once per listing of its merchant, with the amount still exact.
SELECT p.*,
       coalesce(m.merchant_name, p.merchant_id) AS merchant_name,
       (p.installments > 1)::INT AS is_installment
FROM ${labelled_purchases} AS p
LEFT JOIN ${listed_merchants} AS m ON p.merchant_id = m.merchant_id
