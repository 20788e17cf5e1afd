SELECT coalesce(f.customer_id, c.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NULL THEN f.age ELSE c.age END AS age,
       f.* EXCLUDE (customer_id, feature_timestamp, age),
       income,
       email_subscriber
FROM {latest_updates} f FULL JOIN raw_customers c ON f.customer_id = c.customer_id
