-- The feed lines with null for every unreadable value; the text as delivered is in "raw".
SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(purchase_date, ' '),
                                '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?')
         THEN timezone('UTC', try_cast(trim(purchase_date) AS TIMESTAMP))
         WHEN regexp_full_match(trim(purchase_date, ' '),
                                '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
         THEN try_cast(trim(purchase_date) AS TIMESTAMPTZ)
    END AS purchase_date,
    CASE WHEN regexp_full_match(trim(purchase_amount, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trim(purchase_amount) AS DECIMAL(18, 4))
    END AS purchase_amount,
    CASE WHEN regexp_full_match(trim(installments, ' '), '[+-]?(\d+\.?\d*|\.\d+)')
         THEN try_cast(trunc(try_cast(trim(installments) AS DOUBLE)) AS INT)
    END AS installments),
    f AS raw
FROM transaction_feed AS f
