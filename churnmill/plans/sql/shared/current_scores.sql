-- The prediction of the model in service on each customer's latest features.
SELECT customer_id, round(1 / (1 + exp(-z)), 6) AS churn_probability, (z > 0)::INT AS prediction
FROM {feed_logits}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feature_timestamp DESC) = 1
