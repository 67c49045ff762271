-- The merchant rows with their name trimmed and lower-cased; null if nothing is left of it.
SELECT merchant_id, merchant_name,
       nullif(translate(trim(merchant_name, ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS plain
FROM merchants
