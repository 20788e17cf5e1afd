-- Every customer's features for each row of the caller's `runs`, on its `day` and over the transactions that had
-- arrived by its `seen_through`, or over all where that is null.
SELECT runs.*, c.customer_id, age,
       (day - customer_since_date)::INT AS customer_tenure_days,
       count(transaction_id) AS total_transactions_30d,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_spend_30d,
       coalesce(avg(amount::DECIMAL(18, 2)), 0) AS avg_transaction_value_30d,
       coalesce(day - max(transaction_date), 999)::INT AS days_since_last_transaction,
       (total_spend_30d > 1000)::INT AS is_high_value,
       (total_transactions_30d >= 5)::INT AS is_frequent_buyer,
       (age BETWEEN 18 AND 100 AND customer_since_date IS NOT NULL AND total_spend_30d >= 0) IS TRUE AS is_valid
FROM raw_customers c
JOIN runs ON true
LEFT JOIN raw_transactions t ON t.customer_id = c.customer_id AND (change_timestamp > seen_through) IS NOT TRUE
GROUP BY run_time, day, seen_through, c.customer_id, age, customer_since_date
