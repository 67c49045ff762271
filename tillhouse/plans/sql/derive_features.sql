SELECT merchant_id, transaction_id, purchase_date, purchase_amount::DOUBLE AS purchase_amount,
       installments, category, city_id, state_id, received_at, memo, merchant_name,
       year_month, hour, is_installment
FROM ${named_purchases}
