SELECT *, missing_count / tx_count AS missing_share,
       row_number() OVER worst_first AS rank,
       sum(missing_count) OVER worst_first / sum(missing_count) OVER () AS cumulative_share
FROM (SELECT merchant_id, count(*) AS tx_count,
             count(*) FILTER (category = 'Unknown category') AS missing_count
      FROM ${labelled_purchases}
      GROUP BY ALL)
WHERE missing_count > 0
WINDOW worst_first AS (ORDER BY missing_count DESC, merchant_id NULLS LAST)
