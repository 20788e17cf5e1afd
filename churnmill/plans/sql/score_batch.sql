SELECT customer_id, churn_probability, prediction
FROM raw_customers LEFT JOIN {current_scores} USING (customer_id)
