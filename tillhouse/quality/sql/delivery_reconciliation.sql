SELECT file_id, acquirer, business_date, declared_rows,
       count(line_no) AS stored_rows,
       count(DISTINCT line_no) AS distinct_lines,
       CASE WHEN acquirer IS NULL THEN 'unregistered'
            WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN distinct_lines < declared_rows THEN 'short'
            WHEN distinct_lines > declared_rows THEN 'over'
            ELSE 'complete' END AS status
FROM feed_files
FULL JOIN transaction_feed USING (file_id)
GROUP BY file_id, acquirer, business_date, declared_rows
