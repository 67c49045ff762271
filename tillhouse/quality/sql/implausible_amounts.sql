SELECT transaction_id, merchant_id, category, purchase_amount::DOUBLE AS purchase_amount,
       p99::DOUBLE AS category_p99
FROM ${labelled_purchases} AS p
JOIN (SELECT category,
             list(purchase_amount ORDER BY purchase_amount)[(99 * count(*) + 99) // 100] AS p99
      FROM ${labelled_purchases}
      WHERE purchase_amount > 0
      GROUP BY category) USING (category)
WHERE abs(p.purchase_amount) > 10 * p99
