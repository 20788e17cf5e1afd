SELECT customer_id, last_transaction_date,
       CASE WHEN last_transaction_date >= DATE '2025-11-01' THEN 0 ELSE 1 END AS churn_label
FROM raw_customers LEFT JOIN {transaction_aggregates} USING (customer_id)
