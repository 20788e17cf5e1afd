SELECT churn_label, f.* EXCLUDE (customer_id, feature_timestamp)
FROM customer_labels l LEFT JOIN {latest_updates} f ON f.customer_id = l.customer_id
