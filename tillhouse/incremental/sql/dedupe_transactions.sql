SELECT *, count(*) OVER (PARTITION BY transaction_id) AS delivery_count
FROM card_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at DESC, merchant_id DESC NULLS LAST, purchase_date DESC NULLS LAST,
             purchase_amount DESC NULLS LAST, installments DESC NULLS LAST,
             category DESC NULLS LAST, city_id DESC NULLS LAST, state_id DESC NULLS LAST,
             memo DESC NULLS LAST) = 1
