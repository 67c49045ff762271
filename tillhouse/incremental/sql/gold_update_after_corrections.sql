WITH corrected AS ${corrected_purchases}
SELECT * FROM (WITH card_transactions AS (FROM corrected) FROM ${gold_publish})
