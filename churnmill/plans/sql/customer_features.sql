SELECT customer_id,
       age,
       (DATE '2025-12-31' - customer_since_date)::INT AS customer_tenure_days,
       coalesce(transaction_count, 0) AS total_transactions_30d,
       coalesce(total_spend, 0) AS total_spend_30d,
       coalesce(avg_transaction_value, 0) AS avg_transaction_value_30d,
       coalesce(DATE '2025-12-31' - last_transaction_date, 999)::INT AS days_since_last_transaction,
       (total_spend_30d > 1000)::INT AS is_high_value,
       (total_transactions_30d >= 5)::INT AS is_frequent_buyer
FROM raw_customers LEFT JOIN {transaction_aggregates} USING (customer_id)
