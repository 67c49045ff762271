-- Every feed line as it is stored in Silver.
WITH card_transactions AS ${normalize_transactions}
SELECT transaction_id, merchant_id, purchase_date, purchase_amount, installments, category, city_id,
       state_id, file_id, line_no, received_at, merchant_name, year_month, hour, is_installment
FROM ${named_purchases}
