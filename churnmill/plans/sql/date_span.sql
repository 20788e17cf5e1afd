SELECT min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       (last_date - first_date)::INT AS span_days
FROM raw_transactions
