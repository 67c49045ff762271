WITH states AS (
    SELECT merchant_id, NULL::TIMESTAMPTZ AS since, true AS active, merchant_name
    FROM ${smallest_names}
    UNION ALL
    SELECT merchant_id, changed_at, op <> 'delete',
           if(op <> 'delete', nullif(merchant_name, ''), NULL)
    FROM merchant_changes
    WHERE merchant_id <> ''
    QUALIFY row_number() OVER (PARTITION BY merchant_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT *
    FROM states
    WINDOW timeline AS (PARTITION BY merchant_id ORDER BY since NULLS FIRST)
    QUALIFY lag(active) OVER timeline IS DISTINCT FROM active
         OR lag(merchant_name) OVER timeline IS DISTINCT FROM merchant_name
), stretches AS (
    SELECT *, lead(since) OVER (PARTITION BY merchant_id ORDER BY since NULLS FIRST) AS valid_to
    FROM turns
)
SELECT merchant_id,
       row_number() OVER (PARTITION BY merchant_id ORDER BY since NULLS FIRST)::INT AS version_no,
       merchant_name, since AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM stretches
WHERE active
