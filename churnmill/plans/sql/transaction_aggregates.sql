SELECT customer_id,
       count(*) AS transaction_count,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS total_spend,
       avg(amount::DECIMAL(18, 2)) AS avg_transaction_value,
       max(transaction_date) AS last_transaction_date
FROM raw_transactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
