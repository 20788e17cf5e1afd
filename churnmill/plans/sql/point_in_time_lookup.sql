SELECT l.*, u.* EXCLUDE (customer_id, update_timestamp)
FROM customer_labels l
LEFT JOIN feature_updates u ON u.customer_id = l.customer_id AND feature_timestamp <= label_timestamp
QUALIFY row_number() OVER (PARTITION BY l.customer_id ORDER BY feature_timestamp DESC) = 1
