SELECT DISTINCT * EXCLUDE (file_id, line_no, received_at) FROM transaction_feed
