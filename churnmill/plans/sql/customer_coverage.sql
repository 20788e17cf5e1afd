SELECT (SELECT count(DISTINCT customer_id) FROM raw_transactions) AS txn_customers,
       count(*) AS total_customers,
       count(transaction_count) AS covered_customers,
       covered_customers / nullif(total_customers, 0) AS coverage_rate
FROM raw_customers LEFT JOIN {transaction_aggregates} USING (customer_id)
