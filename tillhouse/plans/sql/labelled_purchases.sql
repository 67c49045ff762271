-- Every purchase once, with the defaults and its UTC time, month and hour.
SELECT * REPLACE (coalesce(installments, 0) AS installments,
                  coalesce(category, 'Unknown category') AS category),
       make_timestamp(epoch_us(purchase_date)) AS utc_time,
       strftime(utc_time, '%Y-%m') AS year_month,
       strftime(utc_time, '%H00') AS hour
FROM card_transactions
