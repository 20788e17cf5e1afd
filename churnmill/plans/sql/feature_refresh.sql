SELECT *
FROM {customer_features}
WHERE age BETWEEN 18 AND 100 AND customer_tenure_days IS NOT NULL AND total_spend_30d >= 0
