SELECT category, count(*) AS tx_count, sum(purchase_amount)::DOUBLE AS sales_amount,
       first(category) OVER (PARTITION BY nfc_normalize(lower(trim(category, ' ')))
                             ORDER BY count(*) DESC, category) AS usual_spelling
FROM card_transactions
WHERE category IS NOT NULL
GROUP BY category
QUALIFY category <> usual_spelling
