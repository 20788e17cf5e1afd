SELECT 'raw_customers' AS table_name, customer_id AS row_id, 'age_missing' AS rule_name
FROM raw_customers WHERE age IS NULL
UNION SELECT 'raw_customers', customer_id, 'age_out_of_range' FROM raw_customers WHERE age < 18 OR age > 100
UNION SELECT 'raw_customers', customer_id, 'joined_in_future'
FROM raw_customers WHERE customer_since_date > DATE '2025-12-31'
UNION SELECT 'raw_transactions', transaction_id, 'amount_negative' FROM raw_transactions WHERE amount < 0
UNION SELECT 'raw_transactions', transaction_id, 'amount_too_high' FROM raw_transactions WHERE amount > 5000
UNION SELECT 'raw_transactions', transaction_id, 'dated_in_future'
FROM raw_transactions WHERE transaction_date > DATE '2025-12-31'
UNION SELECT 'raw_transactions', transaction_id, 'dated_before_joining'
FROM raw_transactions JOIN raw_customers USING (customer_id) WHERE transaction_date < customer_since_date
