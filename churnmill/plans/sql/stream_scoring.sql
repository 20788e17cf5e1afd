SELECT DISTINCT event_id, customer_id, churn_probability, prediction
FROM stream_events LEFT JOIN {current_scores} USING (customer_id)
