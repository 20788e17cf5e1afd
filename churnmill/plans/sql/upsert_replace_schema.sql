SELECT customer_id, age::BIGINT AS age, segment, city FROM raw_customers
UNION ALL
SELECT customer_id, age, NULL, NULL FROM {latest_updates} ANTI JOIN raw_customers USING (customer_id)
