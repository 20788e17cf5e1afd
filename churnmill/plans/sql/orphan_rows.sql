SELECT 'raw_transactions' AS table_name, transaction_id AS row_id, customer_id
FROM raw_transactions ANTI JOIN raw_customers USING (customer_id)
UNION
SELECT 'customer_labels', customer_id, customer_id FROM customer_labels ANTI JOIN raw_customers USING (customer_id)
