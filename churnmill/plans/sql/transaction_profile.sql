SELECT count(*) AS total_transactions,
       count(*) FILTER (amount < 0) AS negative_amounts,
       count(*) FILTER (amount > 10000) AS suspicious_high,
       min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS avg_amount,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       min(transaction_date) AS first_txn, max(transaction_date) AS last_txn,
       (last_txn - first_txn)::INT AS date_span_days,
       count(*) / (SELECT nullif(count(*), 0) FROM raw_customers) AS txns_per_customer
FROM raw_transactions
