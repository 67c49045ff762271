SELECT category, year_month,
       count(*) AS tx_count,
       sum(is_installment)::BIGINT AS installment_count,
       avg(is_installment) AS installment_share,
       first(installments ORDER BY alike DESC, installments) FILTER (is_installment = 1)
           AS usual_installments,
       avg(purchase_amount) FILTER (is_installment = 1) AS avg_installment_amount,
       avg(purchase_amount) FILTER (is_installment = 0) AS avg_single_amount
FROM (SELECT *, count(*) OVER (PARTITION BY category, year_month, installments) AS alike
      FROM ${named_purchases})
GROUP BY category, year_month
