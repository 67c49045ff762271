WITH corrected AS ${corrected_purchases}
SELECT transaction_id, merchant_id, purchase_date, purchase_amount::DOUBLE AS purchase_amount,
       installments, category, city_id, state_id, merchant_name, year_month, hour, is_installment
FROM (WITH card_transactions AS (FROM corrected) FROM ${named_purchases})
