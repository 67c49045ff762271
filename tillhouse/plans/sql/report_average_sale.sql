-- Whole-number arithmetic rounds exact halves away from zero.
SELECT merchant_name, state_id,
       sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS avg_purchase_amount
FROM (SELECT merchant_name, state_id,
             (sum(purchase_amount) * 100)::HUGEINT AS cents, count(purchase_amount) AS n
      FROM ${named_purchases}
      GROUP BY ALL)
ORDER BY avg_purchase_amount DESC NULLS LAST
