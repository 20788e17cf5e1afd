SELECT * FROM raw_transactions ORDER BY transaction_id LIMIT 10
