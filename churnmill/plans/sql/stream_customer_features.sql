SELECT * FROM {customer_features} WHERE total_transactions_30d > 0
