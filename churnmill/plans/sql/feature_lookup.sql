SELECT request_id, customer_id, total_spend_30d, days_since_last_transaction, is_high_value, segment, income
FROM inference_log
LEFT JOIN {latest_updates} USING (customer_id)
LEFT JOIN raw_customers USING (customer_id)
