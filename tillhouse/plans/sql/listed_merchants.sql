-- The merchant rows that have an id, with null for an empty name.
SELECT merchant_id, nullif(merchant_name, '') AS merchant_name
FROM merchants
WHERE merchant_id <> ''
