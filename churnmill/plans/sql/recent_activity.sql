SELECT customer_id, count(*) AS recent_txn_count, coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS recent_spend
FROM raw_transactions
WHERE customer_id IS NOT NULL AND transaction_date >= DATE '2025-11-01'
GROUP BY customer_id
