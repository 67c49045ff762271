SELECT transaction_id, merchant_id, purchase_date, purchase_amount::DOUBLE AS purchase_amount,
       installments, category, city_id, state_id,
       coalesce(merchant_name, merchant_id) AS merchant_name,
       coalesce(name_count, 0) AS name_choices
FROM ${labelled_purchases}
LEFT JOIN ${smallest_names} USING (merchant_id)
